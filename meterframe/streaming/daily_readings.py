"""Keep the readings table current as interval data files arrive.

The stream reads either a lines table (``file_name, line_no, line``) or the
text files themselves as they land. A record belongs to the last channel header
above it, so a file is held back until all its lines and pieces have come, in
however many micro-batches. Then its records are totalled and merged into the
readings store with version ``(file, position)``: the later file path and line
win, whatever the batches were and whichever checkpoint the stream runs on. The
store's state is the table itself, so a correction of any age applies.

Files that still lack lines, a line count or a piece are never stored. ``table``
adds what they hold so far to the stored rows when it is called.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.operators.consumption import record_totals
from meterframe.operators.headers import DEFAULT_BUCKET_LINES
from meterframe.operators.tables import fits_table
from meterframe.sources.lines import lines_from_table, number_split_lines
from meterframe.sources.nem12 import read_interval_days
from meterframe.streaming.readings_store import ReadingsStore, latest_per_key
from meterframe.streaming.whole_files import WholeFiles

VERSION_TYPE = "struct<file:string,pos:bigint>"


class DailyReadingsUpdater:
    """Per-batch work.

    ``line_counts`` returns the announced line counts (``file_name, line_count``) as they
    stand; without it the stream carries raw text lines of whole files.
    """

    def __init__(self, store: ReadingsStore, reports: str, line_counts: Callable[[], DataFrame] | None = None,
                 bucket_lines: int = DEFAULT_BUCKET_LINES):
        self.store = store
        self.reports = reports.rstrip("/")
        self.line_counts = line_counts
        self.bucket_lines = bucket_lines
        self.files = WholeFiles(store.spark, f"{self.reports}/files", stitch_pieces=True)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.line_counts is None:
            lines = number_split_lines(batch).withColumnRenamed("source_file", "file_name")
            ready = self.files.take(lines, batch_id, None)
        else:
            ready = self.files.take(batch, batch_id, self.line_counts())
        records = self._records(ready).persist()
        try:
            _rejects(records).write.mode("overwrite").parquet(f"{self.reports}/rejects/batch={batch_id}")
            self.store.apply(_updates(records))
        finally:
            records.unpersist()

    def _records(self, lines: DataFrame) -> DataFrame:
        """Interval records with their totals and what keeps them out of the table."""
        days = read_interval_days(lines_from_table(lines), on_error="keep", bucket_lines=self.bucket_lines)
        refused = F.when(F.col("problem").isNull() & ~fits_table("nmi"), F.lit("bad_nmi"))
        return record_totals(days.withColumn("problem", F.coalesce("problem", refused))).select(
            "source_file", "line_no", "file", "pos", "nmi", "interval_date", "total", "problem"
        )

    def table(self) -> DataFrame:
        """The readings table after all lines that have come so far."""
        return self.store.with_updates(_updates(self._records(self.files.held())))

    def rejects(self) -> DataFrame:
        """Records kept out of the table: ``source_file, line_no, nmi, interval_date, problem``."""
        waiting = _rejects(self._records(self.files.held()))
        stored = self.store.spark.read.schema(waiting.schema).parquet(f"{self.reports}/rejects")
        return stored.select(waiting.columns).union(waiting).distinct()


def _rejects(records: DataFrame) -> DataFrame:
    return records.where(F.col("problem").isNotNull()).select(
        "source_file", "line_no", "nmi", "interval_date", "problem"
    )


def _updates(records: DataFrame) -> DataFrame:
    """The last accepted record of every meter and day."""
    return latest_per_key(
        records.where(F.col("problem").isNull()).select(
            "nmi",
            F.col("interval_date").cast("timestamp_ntz").alias("timestamp"),
            F.col("total").alias("consumption"),
            F.struct("file", "pos").cast(VERSION_TYPE).alias("version"),
        )
    )


def start_daily_readings(lines: DataFrame, updater: DailyReadingsUpdater, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(updater.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
