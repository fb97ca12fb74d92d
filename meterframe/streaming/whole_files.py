"""Hold the lines of a streamed file back until all of them have come.

Senders announce the number of lines of a file. A file is whole once every line from 1 to
that number is there, in however many micro-batches they came. Lines of other files are
carried from batch to batch in a snapshot, so a batch reads only what is still open, and a
batch that runs again finds the snapshot that it started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.schemas import LINES_TABLE
from meterframe.sources.lines import logical_file, piece_count

LINE_COLUMNS = ["file_name", "line_no", "line"]


def file_states(lines: DataFrame, line_counts: DataFrame | None) -> DataFrame:
    """``(file_name, whole)`` of every file with lines; ``whole`` is null without a line count.

    ``line_counts`` of None says that the source delivers every file as a whole.
    """
    if line_counts is None:
        return lines.select("file_name", F.lit(True).alias("whole")).distinct()
    counts = line_counts.groupBy("file_name").agg(F.max("line_count").alias("line_count"))
    announced = F.when(F.col("line_no").between(1, F.col("line_count")), F.col("line_no"))
    return (
        lines.select("file_name", "line_no")
        .join(counts, "file_name", "left")
        .groupBy("file_name", "line_count")
        .agg(F.count_distinct(announced).alias("n"))
        .select("file_name", (F.col("n") == F.col("line_count")).alias("whole"))
    )


def with_all_pieces(states: DataFrame) -> DataFrame:
    """Let the pieces of a cut file be whole only together."""
    files = states.groupBy(logical_file(F.col("file_name")).alias("file")).agg(
        F.bool_and(F.coalesce("whole", F.lit(False))).alias("all_whole"),
        F.count("*").alias("n"),
        F.max(piece_count(F.col("file_name"))).alias("pieces"),
    )
    together = files.where(F.col("all_whole") & (F.col("n") >= F.col("pieces"))).select("file", F.lit(True).alias("t"))
    return (
        states.withColumn("file", logical_file(F.col("file_name")))
        .join(together, "file", "left")
        .select("file_name", F.coalesce("t", F.lit(False)).alias("whole"))
    )


class WholeFiles:
    """Lines of unfinished files, kept under ``folder``; ``stitch_pieces`` joins ``_1of2`` and ``_2of2``."""

    def __init__(self, spark: SparkSession, folder: str, stitch_pieces: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.stitch_pieces = stitch_pieces

    def take(self, lines: DataFrame, batch_id: int, line_counts: DataFrame | None) -> DataFrame:
        """Lines that can be used now: those of whole files, and late ones of files whole before."""
        known = self.held(before=batch_id).unionByName(lines.select(*LINE_COLUMNS))
        states = file_states(known, line_counts)
        if self.stitch_pieces:
            states = with_all_pieces(states)
        released = f"{self.folder}/released/batch={batch_id}"
        states.where("whole").select("file_name").write.mode("overwrite").parquet(released)
        done = self.released(upto=batch_id)
        known.join(done, "file_name", "left_anti").write.mode("overwrite").parquet(
            f"{self.folder}/held/batch={batch_id}"
        )
        return known.join(done, "file_name", "left_semi")

    def held(self, before: int | None = None) -> DataFrame:
        """Lines held back after the last batch, or after the last one before ``before``."""
        batches = [b for b in self._batches("held") if before is None or b < before]
        if not batches:
            return self.spark.createDataFrame([], LINES_TABLE).select(*LINE_COLUMNS)
        return self.spark.read.schema(LINES_TABLE).parquet(f"{self.folder}/held/batch={max(batches)}").select(
            *LINE_COLUMNS
        )

    def released(self, upto: int | None = None) -> DataFrame:
        """Names of the files that have been whole so far."""
        paths = [f"{self.folder}/released/batch={b}" for b in self._batches("released") if upto is None or b <= upto]
        if not paths:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*paths).distinct()

    def _batches(self, kind: str) -> list[int]:
        """Numbers of the batches whose folder was written to the end."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}/batch=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or []]
