"""Streaming sources: report tables and gateway text files as they arrive.

Report streams read Parquet files of typed reports. Of gateway text, the stream only
brings the names of new files; each micro-batch then reads them as a batch job does, so
files of any size are split over tasks and every line keeps its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.schemas import POSITION_REPORT_SCHEMA
from roadwatch.workspace import look_up_files_together

_BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def report_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = POSITION_REPORT_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed position reports from Parquet files landing in ``folder``."""
    look_up_files_together(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Text files landing under ``folder``: ``path`` and ``length``, without their content."""
    look_up_files_together(spark)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path", "length")
