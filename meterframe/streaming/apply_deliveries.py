"""Apply delivered upsert scripts to the readings table as they land.

The stream reads delivery lines (``file_name, line_no, line``); only ``.sql``
files are used. Each micro-batch:

1. holds lines back until their file is whole by the line count its sender
   announced and has a landing in the landing log;
2. recognises the canonical upsert statements of the files that are ready and
   writes their failing lines to a report folder;
3. gives each statement its version (the file's earliest landing time, file
   name, line number) and merges it into the readings store.

Because the store only lets a greater version replace a row, the table ends up
as if all statements ran one by one in landing order, whatever the batches
were and however often a batch was replayed after a failure.

Files without a line count or without a landing are never stored, since either
may still come. ``table`` adds them to the stored rows when it is called, those
without a landing last. A file known to lack lines applies nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.operators.landing import first_landing_order
from meterframe.schemas import LINES_TABLE
from meterframe.sources.deliveries import parse_sql_upserts, sql_lines
from meterframe.streaming.readings_store import ReadingsStore, latest_per_key
from meterframe.streaming.whole_files import WholeFiles, file_states

VERSION_TYPE = "struct<unlanded:boolean,landed_at:timestamp,file_name:string,line_no:bigint>"


def with_versions(statements: DataFrame, landings: DataFrame) -> DataFrame:
    """Add ``version`` (landing order, file, line) to recognised statements."""
    first = first_landing_order(landings)
    joined = statements.join(first, "file_name", "left")
    version = F.struct(
        F.col("first_landed_at").isNull().alias("unlanded"),
        F.col("first_landed_at").alias("landed_at"),
        F.col("file_name"),
        F.col("line_no"),
    ).cast(VERSION_TYPE)
    return joined.withColumn("version", version)


class DeliveryApplier:
    """The per-batch work of the stream; also usable on a batch of lines directly.

    ``landings`` and ``line_counts`` return the landing log and the announced line
    counts (``file_name, line_count``) as they stand.
    """

    def __init__(self, store: ReadingsStore, landings: Callable[[], DataFrame],
                 line_counts: Callable[[], DataFrame], reports: str):
        self.store = store
        self.landings = landings
        self.line_counts = line_counts
        self.reports = reports.rstrip("/")
        self.files = WholeFiles(store.spark, f"{self.reports}/files")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        landings = self.landings()
        landed_counts = self.line_counts().join(landings.select("file_name"), "file_name", "left_semi")
        lines = self.files.take(batch.where(F.col("file_name").endswith(".sql")), batch_id, landed_counts)
        parsed = parse_sql_upserts(sql_lines(lines)).persist()
        try:
            _failing(parsed).write.mode("overwrite").parquet(f"{self.reports}/failures/batch={batch_id}")
            self.store.apply(_updates(parsed, landings))
        finally:
            parsed.unpersist()

    def _waiting(self) -> DataFrame:
        """Parsed lines of held files that nothing is known to be missing from."""
        held = self.files.held()
        usable = file_states(held, self.line_counts()).where(F.coalesce("whole", F.lit(True)))
        return parse_sql_upserts(sql_lines(held.join(usable, "file_name", "left_semi")))

    def table(self) -> DataFrame:
        """The readings table after all files that have come so far."""
        return self.store.with_updates(_updates(self._waiting(), self.landings()))

    def failures(self) -> DataFrame:
        """Lines that are no applicable statement: ``file_name, line_no, reason``."""
        schema = "file_name string, line_no long, reason string"
        stored = self.store.spark.read.schema(schema).parquet(f"{self.reports}/failures")
        return stored.select("file_name", "line_no", "reason").union(_failing(self._waiting())).distinct()

    def never_whole(self) -> DataFrame:
        """Announced scripts that lack lines: ``file_name, line_count``."""
        counts = self.line_counts().where(F.col("file_name").endswith(".sql") & (F.col("line_count") > 0))
        whole = file_states(self.files.held(), counts).where("whole").select("file_name")
        return counts.join(whole.union(self.files.released()), "file_name", "left_anti").select(
            "file_name", "line_count"
        )


def _failing(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def _updates(parsed: DataFrame, landings: DataFrame) -> DataFrame:
    """The last statement of every key in landing order."""
    return latest_per_key(with_versions(parsed.where(F.col("reason").isNull()), landings))


def delivery_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery lines as a stream of the Parquet files under the folder ``source``."""
    reader = spark.readStream.schema(LINES_TABLE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_apply_deliveries(lines: DataFrame, applier: DeliveryApplier, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(applier.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
