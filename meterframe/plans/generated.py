"""Generated interval data shaped like the meters of the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterframe.plans.catalog import read_table
from meterframe.sources.generate import generate_interval_days, meter_spans, render_lines


def generated_lines(spark: SparkSession, tables_dir: str, files: int = 16) -> DataFrame:
    """Interval data file lines for every meter of the readings table over its own span of days."""
    spans = meter_spans(read_table(spark, tables_dir, "meter_readings"))
    return render_lines(generate_interval_days(spans), files=files)


def generated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = meter_spans(read_table(spark, tables_dir, "meter_readings"))
    return generate_interval_days(spans)
