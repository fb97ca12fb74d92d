"""Ad-hoc questions over the daily readings table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ("week", "month")


def lookup_meter(readings: DataFrame, nmis: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Readings of the listed meters from ``start`` to ``end`` inclusive.

    NMIs match exactly (case, spaces and quotes included). The filter is a plain
    ``IN`` list and a half-open timestamp range, so it reaches the Parquet scan:
    row groups and files whose statistics exclude the meters or days are not read.
    On a table written by ``write_readings_table`` (partitioned by ``month``,
    sorted by meter) only the months asked for are listed at all.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    cond = (
        F.col("nmi").isin(list(nmis))
        & (F.col("timestamp") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("timestamp") < F.lit(hi).cast("timestamp_ntz"))
    )
    if "month" in readings.columns:
        # A table written by write_readings_table: prune to the months asked for.
        cond = cond & F.col("month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
    return readings.where(cond).select("nmi", "timestamp", "consumption")


def rollup_consumption(readings: DataFrame, period: str = "week", by: Sequence[str] = ("nmi",)) -> DataFrame:
    """Total consumption per meter per week (starting Monday) or month, and the days counted."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    start = F.date_trunc(period, F.col("timestamp")).cast("date")
    return readings.groupBy(*[F.col(c) for c in by], start.alias("period_start")).agg(
        F.sum("consumption").cast("decimal(38,6)").alias("consumption"),
        F.count(F.lit(1)).alias("days"),
    )
