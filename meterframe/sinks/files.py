"""Writers of daily readings and statistics as files for other systems.

Every writer takes Spark's save ``mode`` (``errorifexists`` by default, so an
existing output is never replaced by accident) and lets Spark name the part
files; each task writes its own part, so output is written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.dates import yyyymmdd
from meterframe.functions.numbers import decimal_text
from meterframe.functions.sql_text import render_upsert
from meterframe.operators.consumption import count_meter_days

CSV_COLUMNS = ["nmi", "timestamp", "consumption"]
# Meter ids are written exactly as they are, spaces included.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def reading_text_columns(readings: DataFrame) -> DataFrame:
    """``nmi``, the day as ``yyyyMMdd`` and the consumption as plain decimal text."""
    return readings.select(
        F.col("nmi"),
        yyyymmdd(F.col("timestamp")).alias("timestamp"),
        decimal_text(F.col("consumption")).alias("consumption"),
    )


def write_csv(readings: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              line_sep: str = "\n") -> None:
    """Write ``nmi,yyyyMMdd,consumption`` lines, with or without a header line."""
    (
        reading_text_columns(readings)
        .write.mode(mode)
        .option("header", header)
        .option("lineSep", line_sep)
        .options(**KEEP_SPACES)
        .csv(path)
    )


def upsert_lines(readings: DataFrame, table: str = "meter_readings") -> DataFrame:
    """One upsert statement per reading, as a single ``value`` column."""
    t = reading_text_columns(readings.where(F.col("consumption").isNotNull()))
    return t.select(render_upsert(F.col("nmi"), F.col("timestamp"), F.col("consumption"), table).alias("value"))


def write_upsert_sql(readings: DataFrame, path: str, table: str = "meter_readings", mode: str = "errorifexists") -> None:
    """Write one ``INSERT ... ON CONFLICT ... DO UPDATE`` statement per reading."""
    upsert_lines(readings, table).write.mode(mode).text(path)


def write_statistics(days: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``{"num_nmi_date_pairs": n}`` as one JSON file."""
    count_meter_days(days).coalesce(1).write.mode(mode).json(path)


def shard_of(nmi, shards: int):
    """A stable shard number for a meter: the same meter always lands in the same shard."""
    return F.pmod(F.xxhash64(nmi), F.lit(shards)).cast("int")


def write_sharded(readings: DataFrame, path: str, shards: int, fmt: str = "csv", mode: str = "errorifexists",
                  table: str = "meter_readings", files_per_shard: int | None = None) -> None:
    """Split readings into ``shards`` folders, each meter in exactly one, for parallel loading.

    ``fmt`` is ``csv`` (headerless lines) or ``sql`` (upsert statements). A shard
    is written as up to ``files_per_shard`` files by as many tasks (by default
    enough to use the session's shuffle parallelism), and all rows of one meter
    go to one file, so no task writes a whole shard of a large output.
    """
    if fmt not in ("csv", "sql"):
        raise ValueError("fmt must be csv or sql")
    if files_per_shard is None:
        parallelism = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        files_per_shard = max(1, parallelism // shards)
    t = reading_text_columns(readings).withColumn("shard", shard_of(F.col("nmi"), shards))
    part = F.pmod(F.xxhash64(F.lit("file"), F.col("nmi")), F.lit(files_per_shard))
    t = t.repartition(shards * files_per_shard, "shard", part)
    if fmt == "csv":
        t.write.mode(mode).options(**KEEP_SPACES).partitionBy("shard").csv(path)
    else:
        lines = t.select(
            render_upsert(F.col("nmi"), F.col("timestamp"), F.col("consumption"), table).alias("value"), "shard"
        )
        lines.write.mode(mode).partitionBy("shard").text(path)


def flatten_records(days: DataFrame) -> DataFrame:
    """Each raw ``300`` record prefixed with its meter and interval length, as one ``value``."""
    return days.select(
        F.concat_ws(",", "nmi", F.coalesce(F.col("interval_length").cast("string"), F.lit("")), "raw").alias("value")
    )


def write_flat_records(days: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Stage flattened records as text, ready for a plain CSV reader."""
    flatten_records(days).write.mode(mode).text(path)


def write_readings_table(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the readings table laid out for lookups of a few meters over a date range.

    Files are partitioned by month, so a date range reads only its months. Rows
    are range-partitioned by (month, meter), so a busy month is written by many
    tasks, each file holds a contiguous range of meters, and rows are sorted by
    meter and day inside it: file and row-group statistics let a lookup skip
    everything that cannot hold its meters.
    """
    (
        readings.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
        .repartitionByRange("month", "nmi")
        .sortWithinPartitions("nmi", "timestamp")
        .write.mode(mode)
        .partitionBy("month")
        .parquet(path)
    )
