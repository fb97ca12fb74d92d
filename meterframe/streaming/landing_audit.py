"""Hourly audit of file landings from the landing notification stream.

Notifications arrive at least once. The stream drops copies by ``landing_id``
with Spark's streaming deduplication, whose state survives restarts in the
checkpoint however far apart the copies arrive, and appends each new landing
to a landings table. Every micro-batch writes its own folder, replaced as a
whole if the batch is run again, so the landings table never holds a landing
twice. The hourly report is an aggregate over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterframe.operators.landing import hourly_landings
from meterframe.schemas import LANDED_FILES


def landing_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing notifications as a stream of the Parquet files under the folder or path pattern ``source``.

    ``file_glob`` restricts the stream to file names matching it.
    """
    reader = spark.readStream.schema(LANDED_FILES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_landing_audit(notifications: DataFrame, landings_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the deduplicating stream into ``landings_path``."""
    landings_path = landings_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landings_path}/batch={batch_id}")

    writer = (
        notifications.dropDuplicates(["landing_id"])
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_audit(spark: SparkSession, landings_path: str) -> DataFrame:
    """The hourly report over the landings written so far."""
    landings = spark.read.schema(LANDED_FILES).parquet(landings_path)
    return hourly_landings(landings)
