"""Column layouts of position reports and of the three result relations.

Every result is a flat relation with a fixed column order, because the text
files they are written to carry no header: the order is the contract.
"""

from pyspark.sql import types as T

# A track is the unit every per-vehicle result groups by: one vehicle on one
# expressway in one direction. Identifiers are compared as exact text.
TRACK = ["vid", "xway", "dir"]

# Fields of a gateway text line, in file order.
LINE_FIELDS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

# Numeric fields of a text line and the Spark type each must fit.
NUMERIC_FIELDS = {
    "time": "int",
    "spd": "smallint",
    "lane": "smallint",
    "dir": "smallint",
    "seg": "smallint",
    "pos": "int",
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("vid", T.StringType()),
        T.StructField("spd", T.ShortType()),
        T.StructField("xway", T.StringType()),
        T.StructField("lane", T.ShortType()),
        T.StructField("dir", T.ShortType()),
        T.StructField("seg", T.ShortType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]
AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
ACCIDENT_COLUMNS = ["time_begin", "time_end", "vid", "xway", "seg", "dir", "pos"]

SPEED_FINE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.IntegerType()),
        T.StructField("vid", T.StringType()),
        T.StructField("xway", T.StringType()),
        T.StructField("seg", T.ShortType()),
        T.StructField("dir", T.ShortType()),
        T.StructField("spd", T.ShortType()),
    ]
)

AVG_SPEED_FINE_SCHEMA = T.StructType(
    [
        T.StructField("time1", T.IntegerType()),
        T.StructField("time2", T.IntegerType()),
        T.StructField("vid", T.StringType()),
        T.StructField("xway", T.StringType()),
        T.StructField("dir", T.ShortType()),
        T.StructField("avg_spd", T.ShortType()),
    ]
)

ACCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("time_begin", T.IntegerType()),
        T.StructField("time_end", T.IntegerType()),
        T.StructField("vid", T.StringType()),
        T.StructField("xway", T.StringType()),
        T.StructField("seg", T.ShortType()),
        T.StructField("dir", T.ShortType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# Result file names, in the order the traffic runs produce them.
SPEED_FINES_FILE = "speedfines.csv"
AVG_SPEED_FINES_FILE = "avgspeedfines.csv"
ACCIDENTS_FILE = "accidents.csv"

# The landed report table: typed reports plus their arrival wall-clock time.
POSITION_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("vid", T.StringType()),
        T.StructField("spd", T.ShortType()),
        T.StructField("xway", T.StringType()),
        T.StructField("lane", T.ShortType()),
        T.StructField("dir", T.ShortType()),
        T.StructField("seg", T.ShortType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
