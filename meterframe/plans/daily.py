"""Daily consumption jobs over a table of raw interval data lines.

The lines table (``file_name, line_no, line``) holds the delivered interval data
files of the lake, one row per physical line; copied rows are allowed. Every job
here reads it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.operators.consumption import (
    count_meter_days,
    daily_last,
    daily_sum,
    group_blocks,
    record_totals_fixed,
)
from meterframe.operators.headers import attach_headers
from meterframe.operators.intervals import coalesce_intervals, explode_intervals
from meterframe.operators.joins import materialize
from meterframe.operators.quality import check_date_order, reconcile_load, validate_records
from meterframe.operators.totals import interval_totals
from meterframe.plans.catalog import read_table
from meterframe.sources.lines import lines_from_table
from meterframe.sources.nem12 import filter_records, parse_headers, read_interval_days

LINES_TABLE = "nem12_lines"


def interval_days(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Interval records of every file, tagged with their meter channel."""
    lines = lines_from_table(read_table(spark, tables_dir, LINES_TABLE))
    return read_interval_days(lines, on_error=on_error)


def totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval records of every file with their exact totals, those with a problem included."""
    return interval_totals(lines_from_table(read_table(spark, tables_dir, LINES_TABLE)))


def dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval records with a meter and a real date, whatever their values and length."""
    days = interval_days(spark, tables_dir, on_error="keep")
    return days.where("block_id IS NOT NULL AND interval_date IS NOT NULL").drop("problem", "total")


def daily_last_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did each meter consume on each day? The last record per meter-day wins."""
    return daily_last(totals(spark, tables_dir))


def daily_sum_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption adding every record of a meter-day, across channels and resends."""
    return daily_sum(totals(spark, tables_dir))


def daily_sum_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums of the first 48 value fields of each record, whatever its interval length."""
    days = dated_records(spark, tables_dir)
    return daily_sum(record_totals_fixed(days).where("total is not null"))


def meter_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct (meter, day) pairs with a readable record."""
    return count_meter_days(totals(spark, tables_dir))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_from_table(read_table(spark, tables_dir, LINES_TABLE))


def filtered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel header and interval record lines of every file; copies of a line count once."""
    kept = filter_records(lines(spark, tables_dir)).dropDuplicates(["source_file", "line_no"])
    return kept.select("source_file", "line_no", "value")


def channel_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every channel header line with its meter, channel, unit and interval length."""
    return parse_headers(lines(spark, tables_dir))


def records_with_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interval record line with the meter and block of the header above it."""
    recs = attach_headers(lines(spark, tables_dir))
    return recs.select(
        "source_file", "line_no", "file", "pos",
        F.col("header.block_id").alias("block_id"), F.col("header.nmi").alias("nmi"),
    )


def interval_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable record with its channel, date, values and the fields behind them."""
    return interval_days(spark, tables_dir).select(
        *("source_file", "line_no", "nmi", "suffix", "uom", "interval_length", "interval_date", "values", "trailer")
    )


def record_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable record with its exact total."""
    return totals(spark, tables_dir).where("problem IS NULL").select(
        "file", "pos", "nmi", "suffix", "interval_date", "total"
    )


def record_totals_first_48(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable record with the total of its first 48 value fields."""
    return record_totals_fixed(dated_records(spark, tables_dir)).select(
        "file", "pos", "nmi", "interval_date", "total"
    )


def blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel header with the number and date span of its records."""
    ls = lines(spark, tables_dir)
    return group_blocks(parse_headers(ls), interval_totals(ls))


def validation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that break a rule of the file format, with the first rule broken."""
    _, rejects = validate_records(interval_days(spark, tables_dir, on_error="keep"))
    return rejects.select("source_file", "line_no", "nmi", "interval_date", "reason")


def date_order_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records out of date order, repeated or after a gap, within their block."""
    dates = totals(spark, tables_dir).select(
        "source_file", "line_no", "file", "pos", "block_id", "nmi", "suffix", "interval_date"
    )
    return check_date_order(materialize(dates))  # read twice, so parsed before


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days of the interval data files versus the rows of the readings table."""
    return reconcile_load(totals(spark, tables_dir).where("problem IS NULL"), read_table(spark, tables_dir, "meter_readings"))


def half_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values of every readable record, coalesced to 30-minute intervals."""
    return coalesce_intervals(interval_days(spark, tables_dir), 30).select(
        "file", "pos", "nmi", "interval_date", "interval_length", "values"
    )


def intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per interval of every readable record, stamped with its end."""
    return explode_intervals(interval_days(spark, tables_dir)).select(
        "source_file", "line_no", "nmi", "interval_date", "interval_no", "interval_end", "value"
    )


def daily_sum_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption per meter, channel (suffix) and day, adding every record."""
    return daily_sum(totals(spark, tables_dir), extra_keys=["suffix"])


def daily_latest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption per meter and day from the record with the latest update time."""
    return daily_last(totals(spark, tables_dir), order_by="update_time")
