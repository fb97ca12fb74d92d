"""Reshaping interval values: coarser intervals, and one row per interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.numbers import TOTAL_TYPE, VALUE_TYPE


def coalesce_intervals(days: DataFrame, minutes: int = 30) -> DataFrame:
    """Add adjacent intervals up to ``minutes`` each, such as two of 15 minutes into one of 30.

    ``minutes`` must divide a day. A record whose length divides ``minutes`` gets
    ``1440 / minutes`` values and that interval length; any other record is
    returned unchanged. Day totals are preserved exactly. The work is per row;
    nothing is shuffled.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("minutes must divide 1440")
    length = F.col("interval_length")
    ok = length.isNotNull() & (length <= minutes) & (F.lit(minutes) % length == 0)
    k = (F.lit(minutes) / length).cast("int")
    slots = F.sequence(F.lit(0), F.lit(1440 // minutes - 1))
    coarse = F.transform(
        slots,
        lambda j: F.aggregate(
            F.slice("values", j * k + 1, k), F.lit(0).cast(VALUE_TYPE), lambda a, x: (a + x).cast(VALUE_TYPE)
        ),
    )
    return days.withColumn("values", F.when(ok, coarse).otherwise(F.col("values"))).withColumn(
        "interval_length", F.when(ok, F.lit(minutes)).otherwise(length)
    )


def explode_intervals(days: DataFrame) -> DataFrame:
    """One row per interval, stamped with the interval's end.

    At 30 minutes interval 1 ends at 00:30 of its date and interval 48 at 00:00
    of the next date, so group intervals by ``interval_date``, not by the date of
    ``interval_end``, to get day totals.
    """
    exploded = days.select(
        "nmi", "suffix", "uom", "interval_length", "interval_date", "source_file", "line_no",
        F.posexplode("values").alias("i", "value"),
    )
    end = F.timestamp_add(
        "MINUTE", (F.col("i") + 1) * F.col("interval_length"), F.col("interval_date").cast("timestamp_ntz")
    )
    return exploded.select(
        "nmi",
        "suffix",
        "uom",
        "interval_date",
        (F.col("i") + 1).alias("interval_no"),
        end.alias("interval_end"),
        F.col("value").cast(TOTAL_TYPE).alias("value"),
        "source_file",
        "line_no",
    )
