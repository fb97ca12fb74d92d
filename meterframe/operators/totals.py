"""Daily totals of interval records, added up before their lines are shuffled.

A whole record's number of fields tells how many values it holds: one per interval, the record
type and date before them and five more fields behind. So its values are summed where
the line is read, and only date, sum and width travel to the record's header. Which
of the sums counts is the header's to say: a record may hold more values than its header
announces. Records that are cut in two or have an unusual width travel as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import TOTAL_TYPE, parse_number_field
from meterframe.functions.text import fields
from meterframe.operators.headers import (
    DEFAULT_BUCKET_LINES,
    classify_lines,
    fill_headers,
    incoming_headers,
)
from meterframe.operators.joins import materialize
from meterframe.sources.nem12 import (
    is_plain,
    record_problem_of,
    record_total_from_text,
    sum_of_fields,
    values_per_day,
    wall_time,
)

# Fields of a record besides its values: type and date, quality, two reasons and two times.
OTHER_FIELDS = 7
# More than any position in a file, so that a bucket's order and a position make one number.
POSITIONS = 10**18


def with_sums(classified: DataFrame, counts: list[int]) -> DataFrame:
    """Add ``width``, ``sums``, ``interval_date`` and ``update_time`` to whole records, and drop their text.

    ``counts`` are the numbers of values that headers announce. ``sums`` adds up the values from
    one of them to the next, null where one isn't a number.
    """
    t = F.col("_fields")
    width = F.size(t) - OTHER_FIELDS
    whole = width.isin(counts) & parse_number_field(F.get(t, width + 2)).isNull()
    # Each step is a projection of its own, so a line is split and checked once.
    lines = classified.withColumn("_fields", F.when(F.col("rtype") == "300", fields(F.col("value"))))
    lines = lines.withColumns({"width": F.when(whole, width), "_plain": is_plain(F.col("value"))})
    sums = [
        F.when(F.col("width") >= end, sum_of_fields(F.slice(t, 3 + start, end - start), F.col("_plain")))
        for start, end in zip([0, *counts], counts)
    ]
    known = F.col("width").isNotNull()
    return lines.withColumns(
        {
            "sums": F.when(known, F.array(*sums).cast(f"array<{TOTAL_TYPE}>")),
            "interval_date": F.when(known, parse_yyyymmdd(F.get(t, 1))),
            "update_time": F.when(known, wall_time(F.get(t, F.col("width") + 5))),
            "value": F.when(~known, F.col("value")),
        }
    ).drop("_fields", "_plain")


def sum_for_count(n: Column, counts: list[int]) -> Column:
    """The sum of a whole record's first ``n`` values; null if it has fewer."""
    total = F.lit(None).cast(TOTAL_TYPE)
    for place, count in enumerate(counts):
        parts = [F.get("sums", k) for k in range(place + 1)]
        added = parts[0]
        for part in parts[1:]:
            added = (added + part).cast(TOTAL_TYPE)
        total = F.when(n == count, added).otherwise(total)
    return F.when(n <= F.col("width"), total)


def interval_totals(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Every interval record with its channel, date and exact total, without its values.

    Returns ``source_file, line_no, file, pos, file_pos, block_id, nmi, suffix, uom, interval_length,
    interval_date, update_time, total, problem`` as ``read_interval_days`` does, and ``file_pos``, one
    number that grows with file path and position. One small row per bucket of lines is
    written first: it holds the header that enters the bucket.
    """
    classified = classify_lines(lines, bucket_lines)
    in_order = incoming_headers(classified).orderBy("file", "bucket")
    buckets = materialize(in_order.withColumn("bucket_order", F.monotonically_increasing_id()))
    lengths = buckets.select(F.explode("interval_lengths").alias("length"))
    n_values = lengths.select(values_per_day(F.col("length")).alias("n")).where("n IS NOT NULL")
    counts = sorted(row.n for row in n_values.distinct().collect())

    carried = ["width", "sums", "interval_date", "update_time", "bucket_order"]
    records = fill_headers(with_sums(classified, counts), buckets, carried)
    n = values_per_day(F.col("header.interval_length"))
    t = fields(F.col("record"))
    as_text = F.col("width").isNull()
    total = F.when(as_text, record_total_from_text(F.col("record"), n)).otherwise(sum_for_count(n, counts))
    date = F.when(as_text, parse_yyyymmdd(F.get(t, 1))).otherwise(F.col("interval_date"))
    updated = F.when(as_text, wall_time(F.get(t, n + 5))).when(F.col("width") == n, F.col("update_time"))
    file_pos = F.col("bucket_order").cast("decimal(19,0)") * F.lit(POSITIONS).cast("decimal(19,0)") + F.col("pos")
    days = records.select(
        "source_file",
        "line_no",
        "file",
        "pos",
        file_pos.cast("decimal(38,0)").alias("file_pos"),
        "header.*",
        date.alias("interval_date"),
        updated.alias("update_time"),
        total.alias("total"),
        F.col("header").isNull().alias("_no_header"),
        n.isNull().alias("_bad_length"),
    )
    return days.withColumn("problem", record_problem_of()).drop("_no_header", "_bad_length")
