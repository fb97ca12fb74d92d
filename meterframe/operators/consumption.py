"""Daily consumption from interval records.

Two daily semantics exist and both are offered:

* ``daily_last``: one figure per meter and day, taken from the **last** record for
  that key in file order (files by path, then line position); a resent record
  replaces the earlier one, and whichever channel comes last wins.
* ``daily_sum``: one figure per meter and day **adding** every record for the key,
  across channels and resends.

Totals are exact decimals, so neither the partitioning nor the order of addition
can change a figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.numbers import TOTAL_TYPE

# The width the fixed-width daily sum adds up, whatever the interval length.
FIXED_WIDTH = 48


def record_total(values: Column) -> Column:
    """Exact sum of a record's values; null when any value is null."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    return F.aggregate(values, zero, lambda acc, x: (acc + x).cast(TOTAL_TYPE))


def record_totals(days: DataFrame) -> DataFrame:
    """Ensure ``total``: the sum of every value of each record, at any interval length.

    Records read by ``read_interval_days`` already carry it (null for a record
    with a problem); otherwise it is added from ``values``.
    """
    if "total" in days.columns:
        return days
    return days.withColumn("total", record_total(F.col("values")))


def record_totals_fixed(days: DataFrame, width: int = FIXED_WIDTH) -> DataFrame:
    """Add ``total``: the sum of the first ``width`` value fields of each record.

    The fields are taken from the raw record whatever the interval length, so a
    15-minute record contributes only its first half day, and a blank or text
    field among them makes the total null.
    """
    from meterframe.functions.numbers import parse_number_field

    tokens = F.slice(F.split(F.col("raw"), ",", -1), 3, width)
    vals = F.transform(tokens, lambda x: parse_number_field(x))
    total = F.when(F.size(tokens) == width, record_total(vals))
    return days.withColumn("total", total)


def _key_columns(extra_keys: Sequence[str]) -> list[Column]:
    return [F.col("nmi"), F.col("interval_date"), *[F.col(k) for k in extra_keys]]


def _readable(totals: DataFrame) -> Column:
    ok = F.col("total").isNotNull()
    if "problem" in totals.columns:
        ok = ok & F.col("problem").isNull()
    return ok


def _complete_rows(out: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    keys = ["nmi", "interval_date", *extra_keys]
    cond = F.col("consumption").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return out.where(cond)


ORDERS = ("file", "update_time")


def daily_last(totals: DataFrame, extra_keys: Sequence[str] = (), order_by: str = "file") -> DataFrame:
    """One row per (nmi, day[, extra keys]): the total of the last record.

    ``order_by="file"`` takes the last record in file order (file path, then
    line). ``order_by="update_time"`` takes the record with the latest update
    time of its own, so a correction wins whatever file it came in; records
    without an update time come first, and ties fall back to file order.

    Records without a total (those with a problem) take no part. They are skipped
    inside the aggregate rather than filtered before it, so each record's total
    is computed exactly once.
    """
    if order_by not in ORDERS:
        raise ValueError(f"order_by must be one of {ORDERS}")
    # One number for the place in file order lets Spark aggregate by hash, without sorting.
    keys = [F.col("file_pos")] if "file_pos" in totals.columns else [F.col("file"), F.col("pos")]
    if order_by == "update_time":
        keys = [F.col("update_time"), *keys]
    order = F.when(_readable(totals), F.struct(*keys) if len(keys) > 1 else keys[0])
    out = totals.groupBy(*_key_columns(extra_keys)).agg(F.max_by("total", order).alias("consumption"))
    return project_readings(_complete_rows(out, extra_keys), extra_keys)


def daily_sum(totals: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (nmi, day[, extra keys]): the sum of all record totals."""
    out = totals.groupBy(*_key_columns(extra_keys)).agg(
        F.sum(F.when(_readable(totals), F.col("total"))).cast(TOTAL_TYPE).alias("consumption")
    )
    return project_readings(_complete_rows(out, extra_keys), extra_keys)


def project_readings(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Shape as ``nmi, timestamp, consumption`` (midnight of the day, exact decimal)."""
    ts = F.col("timestamp") if "timestamp" in df.columns else F.col("interval_date").cast("timestamp_ntz")
    return df.select(
        F.col("nmi").cast("string").alias("nmi"),
        ts.cast("timestamp_ntz").alias("timestamp"),
        *[F.col(k) for k in extra_keys],
        F.col("consumption").cast(TOTAL_TYPE).alias("consumption"),
    )


def count_meter_days(days: DataFrame) -> DataFrame:
    """One row: the exact number of distinct (nmi, day) pairs among the readable records."""
    ok = _readable(days) if "total" in days.columns else F.lit(True)
    return days.select(
        F.count_distinct(F.when(ok, F.col("nmi")), F.col("interval_date")).alias("num_nmi_date_pairs")
    )


def group_blocks(headers: DataFrame, days: DataFrame) -> DataFrame:
    """One row per channel header (block), with a summary of the records under it.

    A repeated header starts a new block, and a block may be empty. Records are
    counted and their date span reported rather than collected into a list, so a
    block of any length stays spread over many tasks.
    """
    per_block = days.groupBy("file", "block_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("interval_date").alias("first_date"),
        F.max("interval_date").alias("last_date"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )
    return headers.join(per_block, ["file", "block_id"], "left").select(
        "file",
        "block_id",
        "source_file",
        F.col("line_no").alias("header_line_no"),
        "nmi",
        "suffix",
        "uom",
        "interval_length",
        F.coalesce("records", F.lit(0)).alias("records"),
        "first_date",
        "last_date",
    )
