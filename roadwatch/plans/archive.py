"""The report archive: every report once, whichever way and however often it came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.lines import INGEST_REPORTS_SQL, UPLOAD_REPORTS_SQL, ingest_reports, quarantine_lines
from roadwatch.workspace import exists

# Reports that agree in these are one.
IDENTITY = ["time", "vid", "xway", "dir", "seg", "pos"]
ARCHIVE_SCHEMA = "day int, time int, vid string, spd short, xway string, lane short, dir short, seg short, pos int"
_COLUMNS = [field.split()[0] for field in ARCHIVE_SCHEMA.split(", ")]
_DAY_SECONDS = 86400
# A day's reports are worked out and written in so many shares at most.
_DAY_SHARES = 128


def unique_reports(reports: DataFrame) -> DataFrame:
    """One row per report, with the greatest ``spd`` and ``lane`` of its copies and its ``day``.

    The rows are shuffled once, into parts that each hold a share of one day or a few.
    """
    day = F.floor(F.col("time") / _DAY_SECONDS).cast("int")
    share = F.pmod(F.xxhash64("vid", "time"), F.lit(_DAY_SHARES))
    dealt = reports.withColumn("day", day).withColumn("_share", share).repartition("day", "_share")
    once = dealt.groupBy("day", "_share", *IDENTITY).agg(F.max("spd").alias("spd"), F.max("lane").alias("lane"))
    return once.select(_COLUMNS)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All reports of an archive; none if it does not exist yet."""
    if not exists(spark, archive):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(_COLUMNS)


def add_to_archive(reports: DataFrame, archive: str) -> None:
    """Add typed reports to the archive at ``archive``, a table with a folder for each day.

    Only the days that new reports belong to are read and replaced. Adding the same reports
    again changes nothing, so a load that broke off can simply be repeated.
    """
    spark = reports.sparkSession
    if exists(spark, archive):
        days = [row.day for row in reports.select(F.floor(F.col("time") / _DAY_SECONDS).alias("day")).distinct().collect()]
        known = read_archive(spark, archive).where(F.col("day").isin(days)).drop("day")
        reports = known.unionByName(reports.select(known.columns))
    # Dynamic overwriting puts the new days in place only when all of them are written, so
    # the old ones can be read until then.
    writer = unique_reports(reports).write.partitionBy("day").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(archive)


def load_archive(
    reports: DataFrame, gateway_lines: DataFrame, uploads: DataFrame, archive: str, quarantine: str
) -> DataFrame:
    """Add typed reports, gateway lines and hand uploads to an archive, and return all of it.

    ``gateway_lines`` has ``seq`` and ``line``; a malformed one fails the load before the
    archive is touched. ``uploads`` has ``line_id``, ``file_name`` and ``line``; its malformed
    lines replace the table at ``quarantine``, each with its reason.
    """
    typed = [*IDENTITY, "spd", "lane"]
    uploaded, malformed = quarantine_lines(uploads)
    parsed = [part.select(typed) for part in (reports, ingest_reports(gateway_lines), uploaded)]
    malformed.write.mode("overwrite").parquet(quarantine)
    add_to_archive(parsed[0].unionByName(parsed[1]).unionByName(parsed[2]), archive)
    return read_archive(reports.sparkSession, archive)


# What a load into an empty archive returns, stated over the three landed tables.
REPORT_ARCHIVE_SQL = f"""
WITH a AS (
  SELECT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports
  UNION ALL SELECT time, vid, spd, xway, lane, dir, seg, pos FROM ({INGEST_REPORTS_SQL})
  UNION ALL SELECT time, vid, spd, xway, lane, dir, seg, pos FROM ({UPLOAD_REPORTS_SQL})
)
SELECT CAST(floor(time / {_DAY_SECONDS}) AS INTEGER) AS day, time, vid, max(spd) AS spd, xway, max(lane) AS lane, dir, seg, pos
FROM a GROUP BY time, vid, xway, dir, seg, pos
"""
