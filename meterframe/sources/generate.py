"""Distributed generation of interval meter data, for load tests and benchmarks.

``generate_interval_days`` builds ``meters x channels x days`` records with
reproducible values from a hash, entirely in Spark; ``render_lines`` writes them
as the lines of interval data files (``file_name, line_no, line``), one file per
group of meters, so the result can be read back by the same jobs that read
delivered files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_TEXT_TYPE = "decimal(18,3)"


def generate_interval_days(spans: DataFrame, suffixes: Sequence[str] = ("E1", "B1"), interval_length: int = 30,
                           seed: int = 0, single_date: bool = False) -> DataFrame:
    """Records for every meter of ``spans`` (``nmi, first_date, last_date``), channel and day.

    Values are in ``[0, 1000)`` with three decimals, derived from a hash of
    ``(seed, nmi, suffix, date, interval)``. With ``single_date`` every record of
    a meter carries ``first_date``, the shape of a benchmark with one key per meter.
    """
    if interval_length < 1 or 1440 % interval_length:
        raise ValueError("interval_length must divide 1440")
    n = 1440 // interval_length
    channels = spans.select(
        "nmi", "first_date", "last_date", F.explode(F.array(*[F.lit(s) for s in suffixes])).alias("suffix")
    )
    # Spans are small but their records are not: given a number, Spark doesn't merge them into a few tasks.
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    channels = channels.repartition(tasks, "nmi", "suffix")
    days = channels.select(
        "nmi",
        "suffix",
        F.posexplode(F.sequence("first_date", "last_date")).alias("day_no", "date"),
        "first_date",
    )
    date = F.col("first_date") if single_date else F.col("date")
    values = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: (F.pmod(F.xxhash64(F.lit(seed), F.col("nmi"), F.col("suffix"), F.col("date"), i), F.lit(1_000_000))
                   / 1000).cast(VALUE_TEXT_TYPE),
    )
    return days.select(
        "nmi",
        "suffix",
        F.lit(interval_length).alias("interval_length"),
        "day_no",
        date.alias("interval_date"),
        values.alias("values"),
    )


def _record_line(days_cols: dict[str, Column]) -> Column:
    vals = F.array_join(F.transform(days_cols["values"], lambda v: v.cast("string")), ",")
    return F.concat_ws(
        ",", F.lit("300"), F.date_format(days_cols["interval_date"], "yyyyMMdd"), vals,
        F.lit("A"), F.lit(""), F.lit(""),
        F.concat(F.date_format(F.date_add(days_cols["interval_date"], 1), "yyyyMMdd"), F.lit("000000")),
        F.lit(""),
    )


def render_lines(days: DataFrame, files: int = 16, prefix: str = "generated/nem12", suffixes: Sequence[str] = ("E1", "B1"),
                 sender: str = "GENERATOR", receiver: str = "RECEIVER") -> DataFrame:
    """Lay generated records out as lines of ``files`` interval data files.

    Each meter goes to one file (by a stable hash); within a file, blocks are
    ordered by meter and channel and records by day. Line numbers come from a
    running sum of block sizes over the blocks of a file (one row per block), so
    no file's lines are ever gathered in one place. Records meet their block by meter
    and channel, as ``generate_interval_days`` deals them out, so it needs no shuffle of their values.
    """
    d = days.withColumn("file_no", F.pmod(F.xxhash64("nmi"), F.lit(files)))
    file_name = F.format_string(f"{prefix}#%07d#{sender}#{receiver}.csv", F.col("file_no"))
    blocks = d.groupBy("file_no", "nmi", "suffix").agg(
        F.count(F.lit(1)).alias("records"), F.first("interval_length").alias("interval_length")
    )
    in_file = Window.partitionBy("file_no").orderBy("nmi", "suffix")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "*",
        (F.coalesce(F.sum(F.col("records") + 1).over(before), F.lit(0)) + 2).alias("header_line"),
    )
    channel_list = "".join(suffixes)
    header_lines = blocks.select(
        file_name.alias("file_name"),
        F.col("header_line").alias("line_no"),
        F.concat_ws(
            ",", F.lit("200"), F.col("nmi"), F.lit(channel_list), F.col("suffix"), F.col("suffix"), F.lit("N1"),
            F.concat(F.lit("M"), F.col("nmi")), F.lit("kWh"), F.col("interval_length").cast("string"), F.lit(""),
        ).alias("line"),
    )
    # Spark takes the records for as small as their spans and would broadcast them, so the hint names the small side.
    recs = d.join(blocks.select("nmi", "suffix", "header_line").hint("shuffle_hash"), ["nmi", "suffix"])
    record_lines = recs.select(
        file_name.alias("file_name"),
        (F.col("header_line") + 1 + F.col("day_no")).alias("line_no"),
        _record_line({"values": F.col("values"), "interval_date": F.col("interval_date")}).alias("line"),
    )
    ends = blocks.groupBy("file_no").agg(F.sum(F.col("records") + 1).alias("body"))
    frame = ends.select(
        "file_no",
        F.explode(F.array(
            F.struct(F.lit(1).cast("long").alias("line_no"),
                     F.lit(f"100,NEM12,202601010000,{sender},{receiver}").alias("line")),
            F.struct((F.col("body") + 2).cast("long").alias("line_no"), F.lit("900").alias("line")),
        )).alias("l"),
    ).select(file_name.alias("file_name"), "l.line_no", "l.line")
    return frame.unionByName(header_lines).unionByName(record_lines)


def meter_spans(readings: DataFrame) -> DataFrame:
    """Per meter of a readings table, its first and last day."""
    return readings.groupBy("nmi").agg(
        F.min(F.to_date("timestamp")).alias("first_date"), F.max(F.to_date("timestamp")).alias("last_date")
    )
