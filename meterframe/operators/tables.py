"""Loads into the daily readings table.

The table is ``id, nmi, timestamp, consumption`` with a unique id, a unique
``(nmi, timestamp)`` and no nulls. Every function here takes the table as it
stands and returns it as it is after the load, plus a report of what was
refused; the caller decides where to write it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.ids import reading_id
from meterframe.functions.numbers import CONSUMPTION_TYPE
from meterframe.operators.joins import MAX_BROADCAST_ROWS, materialize
from meterframe.sources.deliveries import csv_lines, parse_csv_readings, parse_sql_upserts, sql_lines

KEY = ["nmi", "timestamp"]


def table_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("string").alias("id"),
        F.col("nmi").cast("string").alias("nmi"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("consumption").cast(CONSUMPTION_TYPE).alias("consumption"),
    )


def new_rows(readings: DataFrame) -> DataFrame:
    """Readings as table rows with their new ids."""
    return table_rows(readings.withColumn("id", reading_id(F.col("nmi"), F.col("timestamp"))))


def fits_table(nmi: str) -> Column:
    """Whether the readings table can hold a meter: 1 to 10 characters."""
    return F.coalesce(F.length(nmi).between(1, 10), F.lit(False))


def conform_readings(parsed: DataFrame) -> DataFrame:
    """Apply the table's rules to parsed reading lines; ``reason`` names the first rule broken.

    Besides the per-line rules, a key given by more than one otherwise valid line
    (in any file) is ``duplicate_key`` on every such line. The keys are counted
    with a map-side partial aggregation, and only repeated keys are joined back.
    Lines that pass get the id their row would have in the table.
    """
    valid = parsed.where(F.col("reason").isNull())
    repeated = (
        valid.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*KEY, F.lit(True).alias("repeated"))
    )
    out = parsed.join(repeated, KEY, "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("repeated"), F.lit("duplicate_key")))
    row_id = F.when(reason.isNull(), reading_id(F.col("nmi"), F.col("timestamp")))
    return out.select(
        "file_name", "line_no", row_id.alias("id"), "nmi", "timestamp", "consumption", reason.alias("reason")
    )


def conform_delivered_csv(deliveries: DataFrame) -> DataFrame:
    """Delivered CSV reading lines with the table's rules applied."""
    return conform_readings(parse_csv_readings(csv_lines(deliveries)))


def merge_readings(table: DataFrame, updates: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Upsert: each update key is inserted, or sets the consumption of the existing row.

    ``updates`` must hold one row per key. An existing row keeps its id; an
    inserted row gets a new id. Applying the same updates twice gives the same
    table. When the updates are within ``max_broadcast_rows`` (counted after
    materialising them) they are broadcast and the table is streamed through
    without a shuffle; otherwise a shuffle join merges the two.
    """
    table = table_rows(table)
    updates = updates.select(*KEY, F.col("consumption").cast(CONSUMPTION_TYPE).alias("new_consumption"))
    updates = materialize(updates)
    if updates.count() <= max_broadcast_rows:
        probed = table.join(F.broadcast(updates), KEY, "left")
        kept = probed.select(
            "id", *KEY, F.coalesce("new_consumption", "consumption").alias("consumption")
        )
        matched = probed.where(F.col("new_consumption").isNotNull()).select(*KEY)
        inserted = updates.join(matched, KEY, "left_anti").withColumnRenamed("new_consumption", "consumption")
        return kept.unionByName(new_rows(inserted))
    merged = table.join(updates, KEY, "full_outer")
    return table_rows(
        merged.select(
            F.coalesce(F.col("id"), reading_id(F.col("nmi"), F.col("timestamp"))).alias("id"),
            *KEY,
            F.coalesce("new_consumption", "consumption").alias("consumption"),
        )
    )


def last_per_key(statements: DataFrame, order_cols: list[str]) -> DataFrame:
    """For each key, the consumption of the statement that comes last in ``order_cols`` order."""
    return statements.groupBy(*KEY).agg(
        F.max_by("consumption", F.struct(*[F.col(c) for c in order_cols])).alias("consumption")
    )


def apply_upsert_scripts(table: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run delivered upsert scripts in file-name and line order, skipping failing statements.

    Returns the table after all scripts and the failing lines
    (``file_name, line_no, reason``).
    """
    parsed = parse_sql_upserts(sql_lines(deliveries))
    failures = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    good = parsed.where(F.col("reason").isNull())
    return merge_readings(table, last_per_key(good, ["file_name", "line_no"])), failures


def _first_failures(parsed: DataFrame, table: DataFrame) -> DataFrame:
    """Per file: its first line that breaks a rule, repeats a key of the file, or hits the table."""
    line_faults = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    good = parsed.where(F.col("reason").isNull())
    seen = Window.partitionBy("file_name", *KEY).orderBy("line_no")
    repeats = (
        good.select("file_name", "line_no", F.row_number().over(seen).alias("nth"))
        .where(F.col("nth") > 1)
        .select("file_name", "line_no", F.lit("repeated_key").alias("reason"))
    )
    existing = (
        good.join(table.select(*KEY), KEY, "left_semi")
        .select("file_name", "line_no", F.lit("existing_key").alias("reason"))
    )
    return _first_per_file(line_faults.unionByName(repeats).unionByName(existing))


def settle_first_files(pairs: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """One round of ``first_come_files``: the files it refuses, and the pairs still open.

    A file that is the first on all keys it shares loads; files that share a key with it are
    refused. The pairs of both are dropped, and those of keys that only one file still has, so
    every round reads fewer rows than the one before. None if no key is shared.
    """
    first = pairs.groupBy(*KEY).agg(F.min("file_name").alias("first_file"), F.count(F.lit(1)).alias("n"))
    shared = materialize(pairs.join(first.where("n > 1").drop("n"), KEY))
    if shared.isEmpty():
        return None
    is_first = F.bool_and(F.col("file_name") == F.col("first_file"))
    loaded = materialize(
        shared.groupBy("file_name").agg(is_first.alias("is_first")).where("is_first").select("file_name")
    )
    of_loaded = shared.join(loaded.withColumnRenamed("file_name", "first_file"), "first_file", "left_semi")
    refused = materialize(of_loaded.where("file_name <> first_file").select("file_name").distinct())
    settled = loaded.unionByName(refused)
    return refused, shared.drop("first_file").join(settled, "file_name", "left_anti")


def first_come_files(pairs: DataFrame) -> DataFrame:
    """Which files load when each file loads only if no earlier loaded file has one of its keys.

    ``pairs`` holds ``file_name, nmi, timestamp`` (distinct) of the candidate
    files; files are taken in file-name order. Returns ``file_name, loads``.

    Only keys shared by several files matter. They are settled in rounds of distributed joins
    over the pairs still open. The earliest open file always loads, so every round settles at
    least one; in practice conflicts are rare and one or two rounds suffice. No pairs of files
    are ever formed.
    """
    refused = pairs.select("file_name").limit(0)
    still_open = pairs
    while settled := settle_first_files(still_open):
        refused, still_open = refused.unionByName(settled[0]), settled[1]
    refused = refused.withColumn("refused", F.lit(True))
    files = pairs.select("file_name").distinct()
    return files.join(refused, "file_name", "left").select("file_name", F.col("refused").isNull().alias("loads"))


def append_readings(table: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk-load headerless CSV reading files, each file all or nothing.

    A file loads only if every line passes the table's rules, no key repeats in
    it, none is already in the table, and none was loaded by an earlier file (in
    file-name order). Loaded rows get new ids; existing rows are unchanged.

    Returns the table after all files and the refused files with their first
    failing line (``file_name, line_no, reason``).
    """
    table = table_rows(table)
    parsed = parse_csv_readings(csv_lines(deliveries))
    refused = materialize(_first_failures(parsed, table))
    candidates = parsed.join(refused.select("file_name"), "file_name", "left_anti")
    outcome = first_come_files(candidates.select("file_name", *KEY).distinct())
    loaded = materialize(candidates.join(outcome.where("loads"), "file_name", "left_semi"))
    # A file refused for another fault may hit an earlier file's key on a line before it.
    taken = (
        parsed.where(F.col("reason").isNull())
        .join(loaded.select(F.col("file_name").alias("loaded_by"), *KEY), KEY)
        .where(F.col("loaded_by") < F.col("file_name"))
        .select("file_name", "line_no", F.lit("loaded_by_earlier_file").alias("reason"))
    )
    after = table.unionByName(new_rows(loaded.select(*KEY, "consumption")))
    return after, _first_per_file(refused.unionByName(taken))


def _first_per_file(faults: DataFrame) -> DataFrame:
    """Each file's first failing line ``(file_name, line_no, reason)``."""
    return faults.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("reason", F.struct("line_no", "reason")).alias("reason"),
    )
