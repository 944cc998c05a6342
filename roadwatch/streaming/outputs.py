"""Outputs of streaming runs: a new run replaces what an earlier one left, a restart goes on.

An output is a folder. Each run writes to a folder of its own inside it, and the small
file ``current`` names the run whose rows count. A run notes its folder in its
checkpoint. So a restart finds it again, while a start with a new checkpoint opens a
new, empty folder and points ``current`` to it: from then on nothing of the earlier run
is read, even if no row arrives. Folders of earlier runs stay until they are cleared away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.workspace import exists, read_text, replace_text


def open_run(spark: SparkSession, output: str, checkpoint: str) -> str:
    """The folder of the run that ``checkpoint`` belongs to, from now on the one that counts."""
    output = output.rstrip("/")
    note = f"{checkpoint.rstrip('/')}/output"
    run = read_text(spark, note)
    if run is None:
        if exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
            raise ValueError(f"{checkpoint} belongs to a query that names no output")
        run = f"{output}/run-{uuid.uuid4().hex}"
        replace_text(spark, note, run)
    if run.rpartition("/")[0] != output:
        raise ValueError(f"{checkpoint} belongs to a run that writes to {run}")
    replace_text(spark, f"{output}/current", run.rpartition("/")[2])
    return run


def current_run(spark: SparkSession, output: str) -> str | None:
    """The folder of the run that counts; None before the first."""
    output = output.rstrip("/")
    name = read_text(spark, f"{output}/current")
    return name and f"{output}/{name}"


def read_output(spark: SparkSession, output: str, schema: T.StructType | str) -> DataFrame:
    """The rows of the run that counts; none before it has written any."""
    run = current_run(spark, output)
    if run is None or not exists(spark, run):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run)
