"""Tables written once in the cluster's shared folder, to cut lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.workspace import new_run_folder, remove_own_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``spark.checkpoint.dir`` and read it back.

    Steps that follow read the table, so a lost executor never sends them back
    to the steps before it, and nothing is computed twice.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class Rewritten:
    """A table that a loop works out anew from its last state; only the last state is kept."""

    def __init__(self, purpose: str) -> None:
        self._purpose, self._folder = purpose, None

    def staged(self, df: DataFrame) -> DataFrame:
        """Write and read ``df`` as ``staged`` does, then delete what this object wrote before."""
        spark = df.sparkSession
        before, self._folder = self._folder, new_run_folder(spark, self._purpose)
        df.write.parquet(self._folder)
        if before:
            remove_own_folder(spark, before)
        return spark.read.schema(df.schema).parquet(self._folder)
