"""Streaming jobs run to completion over the tables of a folder.

Each job streams its input table with ``availableNow``, so the run processes
everything present and stops; its checkpoint and state live in a new folder
under ``spark.checkpoint.dir``. Running the same job again with the same work
folder resumes where the checkpoint stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterframe.plans.catalog import read_table, stream_path
from meterframe.session import configure, work_dir
from meterframe.streaming.apply_deliveries import (
    VERSION_TYPE,
    DeliveryApplier,
    delivery_stream,
    start_apply_deliveries,
)
from meterframe.streaming.daily_readings import VERSION_TYPE as DAILY_VERSION_TYPE
from meterframe.streaming.daily_readings import DailyReadingsUpdater, start_daily_readings
from meterframe.sources.lines import text_line_stream
from meterframe.streaming.landing_audit import landing_audit, landing_stream, start_landing_audit
from meterframe.streaming.readings_store import ReadingsStore


def run_landing_audit(spark: SparkSession, source: str, work: str, file_glob: str | None = None) -> DataFrame:
    q = start_landing_audit(landing_stream(spark, source, file_glob), f"{work}/landings", f"{work}/checkpoint")
    q.awaitTermination()
    return landing_audit(spark, f"{work}/landings")


def stream_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings per hour from the landing notification stream, copies dropped."""
    configure(spark)
    return run_landing_audit(spark, stream_path(tables_dir, "landed_files"), work_dir(spark, "landing-audit"))


def run_apply_deliveries(spark: SparkSession, source: str, initial_table: DataFrame,
                         landings: Callable[[], DataFrame], line_counts: Callable[[], DataFrame],
                         work: str, file_glob: str | None = None) -> DeliveryApplier:
    """Run the delivery stream to completion.

    ``landings`` and ``line_counts`` return the landing log and the announced line
    counts as they stand; every micro-batch calls them, so it sees what was logged meanwhile.
    """
    store = ReadingsStore(spark, f"{work}/table", f"{work}/staging")
    store.create(initial_table, VERSION_TYPE)
    applier = DeliveryApplier(store, landings, line_counts, f"{work}/reports")
    q = start_apply_deliveries(delivery_stream(spark, source, file_glob), applier, f"{work}/checkpoint")
    q.awaitTermination()
    return applier


def stream_apply_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table after applying the delivered upsert scripts as they land."""
    configure(spark)
    return run_apply_deliveries(
        spark,
        tables_dir,
        read_table(spark, tables_dir, "meter_readings"),
        lambda: read_table(spark, tables_dir, "landed_files"),
        lambda: read_table(spark, tables_dir, "file_manifests"),
        work_dir(spark, "apply-deliveries"),
        "reading_deliveries.parquet",
    ).table()


def run_daily_readings(spark: SparkSession, source: str, initial_table: DataFrame,
                       line_counts: Callable[[], DataFrame], work: str,
                       file_glob: str | None = None) -> DailyReadingsUpdater:
    """Run the stream of interval data lines to completion."""
    store = ReadingsStore(spark, f"{work}/table", f"{work}/staging")
    store.create(initial_table, DAILY_VERSION_TYPE)
    updater = DailyReadingsUpdater(store, f"{work}/reports", line_counts)
    q = start_daily_readings(delivery_stream(spark, source, file_glob), updater, f"{work}/checkpoint")
    q.awaitTermination()
    return updater


def stream_daily_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table kept current from interval data files as they arrive."""
    configure(spark)
    return run_daily_readings(
        spark, tables_dir, read_table(spark, tables_dir, "meter_readings"),
        lambda: read_table(spark, tables_dir, "file_manifests"),
        work_dir(spark, "daily-readings"), "nem12_lines.parquet",
    ).table()


def run_daily_readings_from_text(spark: SparkSession, folder: str, initial_table: DataFrame, work: str,
                                 max_files_per_trigger: int | None = None) -> DailyReadingsUpdater:
    """Keep the readings table current from interval data text files landing in ``folder``."""
    store = ReadingsStore(spark, f"{work}/table", f"{work}/staging")
    store.create(initial_table, DAILY_VERSION_TYPE)
    updater = DailyReadingsUpdater(store, f"{work}/reports")
    q = start_daily_readings(text_line_stream(spark, folder, max_files_per_trigger), updater, f"{work}/checkpoint")
    q.awaitTermination()
    return updater
