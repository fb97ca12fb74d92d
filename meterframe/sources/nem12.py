"""Interval meter data files (the market's ``100/200/300/.../900`` line format) as DataFrames.

``read_interval_days`` turns lines into the ``interval_days`` frame, one row per
``300`` record with its channel header::

    source_file, line_no, file, pos, block_id, nmi, suffix, uom, interval_length,
    interval_date date, values array<decimal(18,6)>, trailer array<string>,
    n_fields int, raw string, problem string

``values`` holds the first ``1440 div interval_length`` fields after the date,
``trailer`` the fields after them (quality, reasons, times), ``update_time`` the
record's update time from the trailer (null when missing or malformed), and
``total`` the exact sum of the values. ``problem`` says why a record cannot give a reading:
``no_header``, ``bad_interval_length``, ``bad_date`` or ``bad_value`` (a value
slot that is blank or not a number).

``total`` is computed straight from the record text in a single pass over its
fields. Jobs that only need totals never build the ``values`` array; Spark
prunes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import TOTAL_TYPE, VALUE_TYPE, parse_number_field
from meterframe.functions.text import fields, record_type
from meterframe.operators.headers import DEFAULT_BUCKET_LINES, attach_headers, header_struct

# Start and length of year, month, day, hour, minute and second in ``yyyyMMddHHmmss``.
TIME_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))

ON_ERROR_MODES = ("fail", "drop", "keep")


def filter_records(lines: DataFrame) -> DataFrame:
    """Header and record lines only: those that start with ``200,`` or ``300,``."""
    return lines.where(F.col("value").startswith("200,") | F.col("value").startswith("300,"))


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per ``200`` line: file, block_id, nmi, suffix, uom, interval_length."""
    h = header_struct(F.col("value"), F.col("pos"))
    return (
        lines.where(record_type(F.col("value")) == "200")
        .dropDuplicates(["file", "pos"])
        .select("source_file", "line_no", "file", h.alias("h"))
        .select("source_file", "line_no", "file", "h.*")
    )


def values_per_day(interval_length: Column) -> Column:
    """``1440 div interval_length`` for a length of 1 to 1440 minutes, else null."""
    ok = interval_length.between(1, 1440)
    return F.when(ok, F.floor(F.lit(1440) / interval_length).cast("int"))


def parse_interval_values(record: Column, n: Column) -> dict[str, Column]:
    """Date, the first ``n`` values and the trailer of a ``300`` line."""
    t = fields(record)
    value_tokens = F.slice(t, 3, F.coalesce(n, F.lit(0)))
    return {
        "interval_date": parse_yyyymmdd(F.get(t, 1)),
        "values": F.transform(value_tokens, lambda x: parse_number_field(x)),
        "trailer": F.when(
            F.size(t) > F.coalesce(n, F.lit(0)) + 2,
            F.slice(t, F.coalesce(n, F.lit(0)) + 3, F.size(t)),
        ).otherwise(F.array().cast("array<string>")),
        "n_fields": F.size(t),
    }


def wall_time(text: Column) -> Column:
    """A ``yyyyMMddHHmmss`` time as it stands, in no time zone; null when it is no real time."""
    digits = F.when(text.rlike(r"^[0-9]{14}\z"), text)
    parts = [F.substring(digits, at, size).cast("int") for at, size in TIME_PARTS]
    return F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(8,6)"))


def is_plain(record: Column) -> Column:
    """Whether a record is ASCII without control characters, as almost all are."""
    return (F.octet_length(record) == F.length(record)) & ~record.rlike("[\\x00-\\x1f]")


def sum_of_fields(values: Column, plain: Column) -> Column:
    """Exact sum of value fields; null when one is not a number.

    In ``plain`` records the decimal cast alone decides what a number is. Any other
    checks each field with ``parse_number_field``.
    """
    zero = F.lit(0).cast(TOTAL_TYPE)
    fast = F.aggregate(values, zero, lambda acc, x: (acc + x.try_cast(VALUE_TYPE)).cast(TOTAL_TYPE))
    checked = F.aggregate(values, zero, lambda acc, x: (acc + parse_number_field(x)).cast(TOTAL_TYPE))
    return F.when(plain, fast).otherwise(checked)


def record_total_from_text(record: Column, n: Column) -> Column:
    """Exact sum of the first ``n`` value fields; null when one is not a number.

    A short record (fewer than ``n`` fields after the date) adds up the fields it
    has, provided they are all numbers; on a record with a trailer this takes in
    the quality flag, which makes the total null.
    """
    return F.when(n.isNotNull(), sum_of_fields(F.slice(fields(record), 3, n), is_plain(record)))


def record_problem_of() -> Column:
    """Why a record can't give a reading: the first rule it breaks, or null."""
    return (
        F.when(F.col("_no_header"), F.lit("no_header"))
        .when(F.col("_bad_length"), F.lit("bad_interval_length"))
        .when(F.col("interval_date").isNull(), F.lit("bad_date"))
        .when(F.col("total").isNull(), F.lit("bad_value"))
    )


def read_interval_days(lines: DataFrame, on_error: str = "fail",
                       bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Parse lines into interval records tagged with their meter channel.

    ``on_error``: ``fail`` raises on the first record with a problem, naming its
    file and line; ``drop`` leaves such records out; ``keep`` returns them with
    ``problem`` set, for validation reports.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    recs = attach_headers(lines, bucket_lines)
    n = values_per_day(F.col("header.interval_length"))
    p = parse_interval_values(F.col("record"), n)
    days = recs.select(
        "source_file",
        "line_no",
        "file",
        "pos",
        F.col("header.block_id").alias("block_id"),
        F.col("header.nmi").alias("nmi"),
        F.col("header.suffix").alias("suffix"),
        F.col("header.uom").alias("uom"),
        F.col("header.interval_length").alias("interval_length"),
        p["interval_date"].alias("interval_date"),
        p["values"].alias("values"),
        p["trailer"].alias("trailer"),
        p["n_fields"].alias("n_fields"),
        wall_time(F.get(p["trailer"], 3)).alias("update_time"),
        record_total_from_text(F.col("record"), n).alias("total"),
        F.col("record").alias("raw"),
        F.col("header").isNull().alias("_no_header"),
        n.isNull().alias("_bad_length"),
    )
    days = days.withColumn("problem", record_problem_of()).drop("_no_header", "_bad_length")
    if on_error == "keep":
        return days
    if on_error == "fail":
        bad = days.where(F.col("problem").isNotNull()).select("source_file", "line_no", "problem").limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"{row['source_file']} line {row['line_no']}: {row['problem']}")
    return days.where(F.col("problem").isNull())
