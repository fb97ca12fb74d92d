"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Raw lines of delivered files, one row per physical line.
LINES_TABLE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# The daily readings table: unique id, unique (nmi, timestamp), no nulls.
READINGS_TABLE = StructType(
    [
        StructField("id", StringType(), False),
        StructField("nmi", StringType(), False),
        StructField("timestamp", TimestampNTZType(), False),
        StructField("consumption", DecimalType(28, 6), False),
    ]
)

# Daily readings without ids, as computed from interval data or delivered files.
READINGS = StructType(
    [
        StructField("nmi", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("consumption", DecimalType(28, 6)),
    ]
)

# Landing notifications of files arriving in the lake.
LANDED_FILES = StructType(
    [
        StructField("landing_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("sender", StringType()),
        StructField("attempt", IntegerType()),
    ]
)

# Channel header carried onto each interval record.
HEADER = StructType(
    [
        StructField("block_id", LongType()),
        StructField("nmi", StringType()),
        StructField("suffix", StringType()),
        StructField("uom", StringType()),
        StructField("interval_length", IntegerType()),
    ]
)
