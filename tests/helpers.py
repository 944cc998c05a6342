"""Small builders shared by the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schemas import REPORT_SCHEMA


def reports_from_csv(spark: SparkSession, text: str) -> DataFrame:
    """Reports from headerless lines ``time,vid,spd,xway,lane,dir,seg,pos``; seq is the line number."""
    rows = []
    for seq, line in enumerate(l for l in text.strip("\n").split("\n")):
        t, vid, spd, xway, lane, d, seg, pos = line.split(",")
        rows.append((seq + 1, int(t), vid, int(spd), xway, int(lane), int(d), int(seg), int(pos)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def lines_of(df: DataFrame) -> Counter:
    """The rows of a result as a multiset of comma-joined lines."""
    return Counter(",".join(str(v) for v in row) for row in df.collect())


def csv_multiset(text: str) -> Counter:
    return Counter(l for l in text.strip("\n").split("\n") if l)


def shuffled_rows(df: DataFrame) -> list[int]:
    """Run a query; the rows written to each of its shuffles, the last shuffle first."""
    df.collect()

    def found(node) -> list[int]:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return found(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return found(node.plan())
        own = [node.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
        children = node.children()
        return own + [n for i in range(children.size()) for n in found(children.apply(i))]

    return found(df._jdf.queryExecution().executedPlan())
