"""Attach each interval record to the nearest channel header above it.

A ``300`` record line carries no meter id; it belongs to the last ``200`` line
before it in the same (logical) file. That is a forward fill in line order,
which must not send a whole file through one task. The work is split in two
levels:

1. Lines are bucketed by position (``pos div bucket_lines``). One shuffle by
   ``(file, bucket)`` (the file by a 64-bit hash of its name) removes copied lines and sorts each bucket; a window then
   fills headers forward inside the bucket and glues a wrapped record to its
   continuation line.
2. A small summary holds the last header of each bucket, aggregated map-side
   (by hash, over header rows only) before its shuffle. A running ``last`` over the buckets of a file gives the
   header that enters each bucket from above. The records leave step 1 already
   hash-partitioned and sorted by ``(file, bucket)``, so joining the summary back
   moves only the summary; the records are not shuffled again.

Work per task is bounded by ``bucket_lines`` whatever the size of a file, and a
hot meter's lines are spread over as many buckets as they span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.text import RECORD_TYPES, fields, is_blank, record_type

# Lines per bucket: small enough that a file spreads over many tasks, large
# enough that the per-bucket summary stays a small fraction of the lines.
DEFAULT_BUCKET_LINES = 16_384


def header_struct(value: Column, pos: Column) -> Column:
    """The channel header of a ``200`` line, carried as one value."""
    t = fields(value)
    return F.struct(
        pos.alias("block_id"),
        F.get(t, 1).alias("nmi"),
        F.get(t, 4).alias("suffix"),
        F.get(t, 7).alias("uom"),
        F.get(t, 8).try_cast("int").alias("interval_length"),
    )


def classify_lines(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Keep header, record and continuation lines; add the header struct and the bucket.

    A continuation is a non-blank line that starts with no known record type: the
    second half of a record wrapped onto two physical lines. It is put into the
    bucket of the line above it so the two meet in one task.
    """
    rtype = record_type(F.col("value"))
    is_cont = ~is_blank(F.col("value")) & ~rtype.isin(*RECORD_TYPES)
    kept = lines.select(
        "file",
        "pos",
        "source_file",
        "line_no",
        "value",
        rtype.alias("rtype"),
        is_cont.alias("is_cont"),
    ).where(F.col("rtype").isin("200", "300") | F.col("is_cont"))
    return kept.select(
        "*",
        F.xxhash64("file").alias("file_id"),
        F.when(F.col("rtype") == "200", header_struct(F.col("value"), F.col("pos"))).alias("header"),
        F.floor((F.col("pos") - F.col("is_cont").cast("long")) / F.lit(bucket_lines)).cast("long").alias("bucket"),
    )


def incoming_headers(classified: DataFrame) -> DataFrame:
    """Per (file, bucket): the last header of any earlier bucket, and the bucket's interval lengths."""
    # Only header rows enter the list (a bucket holds at most bucket_lines of
    # them), so a hash aggregate collects them without sorting every line.
    positioned = F.when(F.col("header").isNotNull(), F.struct(F.col("pos"), F.col("header")))
    last_in_bucket = classified.groupBy("file_id", "file", "bucket").agg(
        F.array_max(F.collect_list(positioned)).getField("header").alias("last_header"),
        F.collect_set("header.interval_length").alias("interval_lengths"),
    )
    earlier = Window.partitionBy("file_id", "file").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return last_in_bucket.select(
        "file_id",
        "file",
        "bucket",
        F.last("last_header", ignorenulls=True).over(earlier).alias("incoming"),
        "interval_lengths",
    )


def attach_headers(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Interval record lines with their channel header.

    Returns ``source_file, line_no, file, pos, record, header`` where ``record`` is
    the record's full text (a wrapped record is glued back together) and
    ``header`` is null for a record with no header above it in its file.
    """
    classified = classify_lines(lines, bucket_lines)
    return fill_headers(classified, incoming_headers(classified))


def fill_headers(classified: DataFrame, incoming: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Records of classified lines with their header, see ``attach_headers``.

    ``carried`` names columns of the lines and of ``incoming`` that the records keep.
    """
    of_lines = [name for name in carried if name in classified.columns]
    # Partitions and sorts lead with a 64-bit hash of the file name: file names
    # share long prefixes, which would make every sort comparison walk strings.
    # The name itself stays in the keys, so equal hashes never merge two files.
    w = Window.partitionBy("file_id", "bucket", "file").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The stage after this shuffle parses every record, so it keeps the session's
    # full shuffle parallelism rather than letting adaptive execution merge it
    # into a few large partitions.
    parts = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduped = classified.repartition(parts, "file_id", "bucket", "file").dropDuplicates(
        ["file_id", "bucket", "file", "pos"]
    )
    filled = deduped.select(
        "source_file",
        "line_no",
        "file_id",
        "file",
        "bucket",
        "pos",
        "rtype",
        "value",
        *of_lines,
        F.last("header", ignorenulls=True).over(upto).alias("local_header"),
        F.lead("value").over(w).alias("next_value"),
        F.lead("is_cont").over(w).alias("next_is_cont"),
        F.lead("pos").over(w).alias("next_pos"),
    ).where(F.col("rtype") == "300")
    glued = F.when(
        F.coalesce(F.col("next_is_cont"), F.lit(False)) & (F.col("next_pos") == F.col("pos") + 1),
        F.concat(F.col("value"), F.lit(","), F.col("next_value")),
    ).otherwise(F.col("value"))
    records = filled.select(
        *("source_file", "line_no", "file_id", "file", "bucket", "pos"), glued.alias("record"), "local_header", *of_lines
    )
    # The join keys are the records' partitioning keys, so only the summary moves.
    joined = records.join(incoming, ["file_id", "bucket", "file"], "left")
    return joined.select(
        "source_file",
        "line_no",
        "file",
        "pos",
        "record",
        F.coalesce("local_header", "incoming").alias("header"),
        *carried,
    )
