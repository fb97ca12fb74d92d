"""Export jobs: daily readings written as files for other systems, then read back.

Each job writes into a new folder under ``spark.checkpoint.dir`` and returns
what a consumer reads from it, so a run checks its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import CONSUMPTION_TYPE
from meterframe.operators.consumption import daily_sum, record_total
from meterframe.plans import daily
from meterframe.session import work_dir
from meterframe.sinks.files import KEEP_SPACES, write_csv, write_flat_records, write_sharded, write_statistics, write_upsert_sql
from meterframe.sources.deliveries import parse_sql_upserts
from meterframe.sources.flat_csv import leading_values, scan_flat_csv

READ_BACK_CSV = "nmi string, timestamp string, consumption string"


def read_reading_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``nmi,yyyyMMdd,consumption`` files with a declared schema."""
    df = spark.read.schema(READ_BACK_CSV).options(**KEEP_SPACES).csv(path)
    return df.select(
        "nmi",
        parse_yyyymmdd(F.col("timestamp")).cast("timestamp_ntz").alias("timestamp"),
        F.col("consumption").cast(CONSUMPTION_TYPE).alias("consumption"),
    )


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings written as headerless CSV and read back."""
    out = work_dir(spark, "csv-export")
    write_csv(daily.daily_last_readings(spark, tables_dir), out)
    return read_reading_csv(spark, out)


def sql_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings written as upsert statements and read back by recognising them."""
    out = work_dir(spark, "sql-export")
    write_upsert_sql(daily.daily_last_readings(spark, tables_dir), out)
    lines = spark.read.text(out).select(
        F.lit(out).alias("file_name"), F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line")
    )
    return parse_sql_upserts(lines).select("nmi", "timestamp", "consumption", "reason")


def statistics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meter-day statistics file, written and read back."""
    out = work_dir(spark, "statistics")
    write_statistics(daily.interval_days(spark, tables_dir), out)
    return spark.read.schema("num_nmi_date_pairs long").json(out)


def sharded_export(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Daily readings split into shards for parallel loading, read back with their shard."""
    out = work_dir(spark, "sharded")
    write_sharded(daily.daily_last_readings(spark, tables_dir), out, shards)
    back = spark.read.schema(READ_BACK_CSV + ", shard int").options(**KEEP_SPACES).csv(out)
    return back.select(
        "nmi",
        parse_yyyymmdd(F.col("timestamp")).cast("timestamp_ntz").alias("timestamp"),
        F.col("consumption").cast(CONSUMPTION_TYPE).alias("consumption"),
        "shard",
    )


def fixed_width_daily_sum(spark: SparkSession, tables_dir: str, width: int = 48) -> DataFrame:
    """Records flattened to text, read back, and summed per meter-day over their first 48 values."""
    out = work_dir(spark, "flat-records")
    write_flat_records(daily.dated_records(spark, tables_dir), out)
    flat = scan_flat_csv(spark, out)
    totals = flat.select(
        "nmi", "interval_date",
        F.when(F.size(F.slice("fields", 1, width)) == width, record_total(leading_values(F.col("fields"), width)))
        .alias("total"),
    )
    return daily_sum(totals)
