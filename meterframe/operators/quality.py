"""Validation of interval records and reconciliation of loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.numbers import DECIMAL_PATTERN
from meterframe.operators.headers import DEFAULT_BUCKET_LINES

# Interval lengths the file format allows, in minutes.
VALID_INTERVAL_LENGTHS = (5, 15, 30)


def record_problem(days: DataFrame) -> Column:
    """The first rule a record breaks, or null.

    Rules, in order: a header above the record; an NMI of exactly 10 characters
    without spaces or lower-case letters; an interval length of 5, 15 or 30; a
    real date; exactly ``1440 / length`` values (a short record, or a numeric
    field where the quality flag should be, is reported); and only numbers in
    the value fields.
    """
    n = F.floor(F.lit(1440) / F.col("interval_length"))
    first_trailer = F.get(F.col("trailer"), 0)
    return (
        F.when(F.col("block_id").isNull(), F.lit("no_header"))
        .when(
            F.col("nmi").isNull()
            | (F.length("nmi") != 10)
            | F.col("nmi").rlike(r"\s")
            | (F.col("nmi") != F.upper("nmi")),
            F.lit("bad_nmi"),
        )
        .when(~F.col("interval_length").isin(*VALID_INTERVAL_LENGTHS) | F.col("interval_length").isNull(),
              F.lit("bad_interval_length"))
        .when(F.col("interval_date").isNull(), F.lit("bad_date"))
        .when(F.col("n_fields") < n + 7, F.lit("too_few_values"))
        .when((F.col("n_fields") > n + 7) | F.trim(first_trailer).rlike(DECIMAL_PATTERN), F.lit("too_many_values"))
        .when(F.exists("values", lambda v: v.isNull()), F.lit("bad_value"))
    )


def validate_records(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split interval records (read with ``on_error="keep"``) into valid ones and rejects.

    Rejects are ``source_file, line_no, nmi, interval_date, reason, raw``.
    """
    judged = days.withColumn("reason", record_problem(days))
    valid = judged.where(F.col("reason").isNull()).drop("reason", "problem")
    rejects = judged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "nmi", "interval_date", "reason", "raw"
    )
    return valid, rejects


def previous_in_file(df: DataFrame, value: Column, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Add ``previous``: ``value`` of the row just before each row in its file's ``pos`` order.

    Within a bucket of positions a ``lag`` gives it; the first row of a bucket
    takes the last value of the nearest earlier bucket, from a small per-bucket
    summary. No file or block goes through one task.
    """
    b = (
        df.withColumn("_v", value)
        .withColumn("_bucket", F.floor(F.col("pos") / F.lit(bucket_lines)).cast("long"))
        .withColumn("_file_id", F.xxhash64("file"))
    )
    # Keys lead with a hash of the file name, as in header attachment, so sorts
    # compare numbers before the (long, shared-prefix) names.
    keys = ["_file_id", "_bucket", "file"]
    w = Window.partitionBy(*keys).orderBy("pos")
    local = b.withColumn("_prev", F.lag("_v").over(w))
    last_in_bucket = b.groupBy(*keys).agg(F.max_by("_v", "pos").alias("_last"))
    earlier = Window.partitionBy("_file_id", "file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    incoming = last_in_bucket.select(*keys, F.last("_last", ignorenulls=True).over(earlier).alias("_in"))
    joined = local.join(incoming, keys, "left")
    return joined.withColumn("previous", F.coalesce("_prev", "_in")).drop("_v", "_bucket", "_file_id", "_prev", "_in")


def check_date_order(days: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Records whose date does not follow the last real date of their block, and gaps.

    Returns ``source_file, line_no, nmi, suffix, interval_date, previous_date,
    reason`` with reason ``out_of_order`` (earlier than the previous date),
    ``repeated_date`` (equal) or ``gap`` (one or more days missing in between).
    """
    prev = previous_in_file(
        days.where(F.col("block_id").isNotNull() & F.col("interval_date").isNotNull()),
        F.struct(F.col("block_id"), F.col("interval_date")),
        bucket_lines,
    )
    same_block = F.col("previous.block_id") == F.col("block_id")
    prev_date = F.when(same_block, F.col("previous.interval_date"))
    flagged = prev.select(
        "source_file",
        "line_no",
        "nmi",
        "suffix",
        "interval_date",
        prev_date.alias("previous_date"),
    )
    gap = F.datediff("interval_date", "previous_date")
    reason = (
        F.when(gap < 0, F.lit("out_of_order"))
        .when(gap == 0, F.lit("repeated_date"))
        .when(gap > 1, F.lit("gap"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def reconcile_load(days: DataFrame, readings: DataFrame) -> DataFrame:
    """One row of load statistics: meter-days in, rows out, missing and unexpected keys."""
    keys_in = days.select("nmi", F.col("interval_date").cast("timestamp_ntz").alias("timestamp")).distinct()
    keys_out = readings.select("nmi", "timestamp", F.lit(True).alias("out"))
    joined = keys_in.withColumn("in_", F.lit(True)).join(keys_out, ["nmi", "timestamp"], "full_outer")
    return joined.agg(
        F.count_if(F.col("in_")).alias("meter_days_in"),
        F.count_if(F.col("out")).alias("rows_out"),
        F.count_if(F.col("in_") & F.col("out").isNull()).alias("missing_keys"),
        F.count_if(F.col("out") & F.col("in_").isNull()).alias("unexpected_keys"),
    )
