"""Line sources: text files in the lake, or a table of already numbered lines.

Both give the ``lines`` frame::

    source_file string   the delivered file (path or name)
    line_no     long     1-based physical line number in source_file
    file        string   the logical file: pieces ``X_1of2.csv`` and ``X_2of2.csv`` form ``X.csv``
    pos         long     position in the logical file; orders its lines across pieces
    value       string   the line without a trailing CR or a leading byte order mark

A file cut into pieces is one logical file, so the records at the top of a later
piece belong to the last channel header of the piece before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.functions.text import clean_line

# ``name_3of7.csv`` -> logical ``name.csv``, piece 3.
PIECE_PATTERN = r"^(.*)_([0-9]+)of([0-9]+)(\.[^./]*)?$"
# Lines per piece that ``pos`` leaves room for (2**40).
PIECE_SHIFT = 40


def logical_file(source_file: Column) -> Column:
    piece = F.regexp_extract(source_file, PIECE_PATTERN, 2)
    stem = F.regexp_extract(source_file, PIECE_PATTERN, 1)
    ext = F.regexp_extract(source_file, PIECE_PATTERN, 4)
    return F.when(piece != "", F.concat(stem, ext)).otherwise(source_file)


def piece_number(source_file: Column) -> Column:
    """The piece of a cut file (1, 2, ...), or 0 for a file that was not cut."""
    piece = F.regexp_extract(source_file, PIECE_PATTERN, 2)
    return F.when(piece != "", piece.cast("long")).otherwise(F.lit(0)).cast("long")


def piece_count(source_file: Column) -> Column:
    """The number of pieces that the file was cut into, 1 for a file that was not cut."""
    count = F.regexp_extract(source_file, PIECE_PATTERN, 3)
    return F.when(count != "", count.cast("long")).otherwise(F.lit(1)).cast("long")


def with_positions(df: DataFrame, stitch_pieces: bool = True) -> DataFrame:
    """Add ``file``, ``pos`` and the cleaned ``value`` to rows of source_file, line_no, line."""
    if stitch_pieces:
        file = logical_file(F.col("source_file"))
        # Each piece gets its own range of positions, after those of an uncut
        # file of the same name, so no two lines ever share a position.
        pos = F.shiftleft(piece_number(F.col("source_file")), PIECE_SHIFT) + F.col("line_no")
    else:
        file = F.col("source_file")
        pos = F.col("line_no")
    return df.select(
        "source_file",
        "line_no",
        file.alias("file"),
        pos.alias("pos"),
        clean_line(F.col("line")).alias("value"),
    )


def lines_from_table(table: DataFrame, stitch_pieces: bool = True) -> DataFrame:
    """Lines from a table of ``file_name, line_no, line`` (copies of a line are allowed)."""
    df = table.select(F.col("file_name").alias("source_file"), "line_no", "line")
    return with_positions(df, stitch_pieces)


def scan_lines(spark: SparkSession, paths: str | list[str], stitch_pieces: bool = True,
               recursive: bool = False, max_broadcast_splits: int = 2_000_000) -> DataFrame:
    """Read text files in parallel and number every line within its file.

    Each split of a file is read by one task, in order. A first small job counts
    the lines of every split; a running sum over the splits of each file then
    gives the number of lines before each split, and a line's number is that plus
    its offset in the split. Only the per-split counts move between tasks, never
    the text. The count table has one row per split; before anything runs, the
    number of splits is bounded from the scan's file count and bytes, and within
    ``max_broadcast_splits`` the table is broadcast (the usual case: a 100 TB lake
    in 128 MB splits has under a million). Beyond it the text is joined by a
    shuffle instead. Both sides come from the same scan in the same query, so
    they always agree on the split layout.

    ``source_file`` is the file's URI as Spark reports it (special characters
    percent-encoded).
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    raw = reader.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    broadcast = split_bound(raw) <= max_broadcast_splits
    return with_positions(number_split_lines(raw, broadcast), stitch_pieces)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` as a stream, with their file and split.

    Line numbers cannot be assigned on a stream; ``number_split_lines`` does it
    per micro-batch (a file must arrive whole, within one batch).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def number_split_lines(raw: DataFrame, broadcast: bool = True) -> DataFrame:
    """Number the lines of ``line, source_file, split_start`` rows read straight from files.

    ``raw`` must come from a file scan whose partitions hold whole splits in
    order, as a batch read or a micro-batch of a file stream does. Returns
    ``source_file, line_no, line``.
    """
    seq = raw.withColumn("seq", F.monotonically_increasing_id())
    splits = seq.groupBy("source_file", "split_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("seq").alias("first_seq")
    )
    before = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "source_file",
        "split_start",
        "first_seq",
        F.coalesce(F.sum("split_lines").over(before), F.lit(0)).alias("lines_before"),
    )
    numbered = seq.join(F.broadcast(splits) if broadcast else splits, ["source_file", "split_start"], "left")
    return numbered.select(
        "source_file",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def split_bound(scan: DataFrame) -> int:
    """An upper bound on the number of file splits a scan reads, known before it runs."""
    jdf = scan._jdf
    files = len(jdf.inputFiles())
    size = int(str(jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    split = scan.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return files + size // max(split, 1) + 1
