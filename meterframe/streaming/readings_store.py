"""A readings table kept current by incremental loads.

The table lives in Parquet, partitioned by ``day``, with one extra column
``version``: the position of the statement or record that last set the row
(for example landing time, file and line). An update replaces a row only when
its version is greater, so

* replaying a micro-batch after a failure changes nothing it already changed,
* the final table does not depend on the order in which updates arrive, and
* rows that were in the table before any load (version null) yield to any update.

Each load rewrites only the day partitions it touches: the merged rows of those
days are first written to a staging folder and marked as ready, then swapped in
with a dynamic partition overwrite. Parquet gives no atomic multi-partition
commit, so there must be one writer at a time. A swap that was interrupted is
done again from its staged copy before anything else is merged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.functions.ids import reading_id
from meterframe.functions.numbers import CONSUMPTION_TYPE

KEY = ["nmi", "timestamp"]


class ReadingsStore:
    """The readings table at ``path``, with staging space under ``staging``."""

    def __init__(self, spark: SparkSession, path: str, staging: str, version_type: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = staging.rstrip("/")
        self.version_type = version_type

    def _schema(self) -> str:
        if self.version_type is None:
            raise ValueError("the store's version type is unknown; pass it or call create() first")
        return (
            f"id string, nmi string, timestamp timestamp_ntz, consumption {CONSUMPTION_TYPE}, "
            f"version {self.version_type}, day date"
        )

    def _read_all(self, path: str) -> DataFrame:
        # A declared schema: a table with no rows has no files to infer one from.
        return self.spark.read.schema(self._schema()).parquet(path)

    def _path(self, path: str):
        """A Hadoop path and its file system."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Whether the table was written to the end once."""
        done, fs = self._path(f"{self.path}/_SUCCESS")
        return fs.exists(done)

    def create(self, table: DataFrame, version_type: str) -> None:
        """Write the initial table once; a later call keeps what is there and repairs it."""
        self.version_type = version_type
        if self.exists():
            self.repair()
            return
        rows = table.select(
            F.col("id").cast("string").alias("id"),
            F.col("nmi").cast("string").alias("nmi"),
            F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
            F.col("consumption").cast(CONSUMPTION_TYPE).alias("consumption"),
            F.lit(None).cast(version_type).alias("version"),
            F.to_date("timestamp").alias("day"),
        )
        rows.write.mode("errorifexists").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        """The table as ``id, nmi, timestamp, consumption``."""
        return self._read_all(self.path).select("id", "nmi", "timestamp", "consumption")

    def with_updates(self, updates: DataFrame) -> DataFrame:
        """The table as it would be after ``updates``, without storing them."""
        merged = _merged(self._read_all(self.path), updates)
        return merged.select("id", "nmi", "timestamp", "consumption")

    def apply(self, updates: DataFrame) -> None:
        """Merge ``updates`` (``nmi, timestamp, consumption, version``; one row per key)."""
        self.repair()
        # The distinct days of a batch are bounded by the calendar span it covers.
        days = [r["day"] for r in updates.select(F.to_date("timestamp").alias("day")).distinct().collect()]
        if not days:
            return
        stage = f"{self.staging}/{uuid.uuid4().hex}"
        current = self._read_all(self.path).where(F.col("day").isin(days))
        _merged(current, updates).write.parquet(stage)
        ready, fs = self._path(f"{stage}/_READY")
        fs.create(ready).close()
        self._swap_in(stage)
        # Without its mark, a half-deleted copy is never taken for a whole one.
        fs.delete(ready, False)
        fs.delete(ready.getParent(), True)

    def repair(self) -> None:
        """Finish the swap of a staged copy that an interrupted run left behind."""
        pattern, fs = self._path(f"{self.staging}/*/_READY")
        for found in fs.globStatus(pattern) or []:
            stage = found.getPath().getParent().toString()
            swapped, _ = self._path(f"{stage}/_SWAPPED")
            if not fs.exists(swapped):
                self._swap_in(stage)
                fs.create(swapped).close()

    def _swap_in(self, stage: str) -> None:
        # Ranges of day and meter: a busy day is spread over tasks, and a task writes few days.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            self._read_all(stage)
            .repartitionByRange(parts, "day", "nmi")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )


def _merged(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows after updates: a greater version replaces the consumption, new keys get an id."""
    updates = updates.select(
        *KEY,
        F.col("consumption").cast(CONSUMPTION_TYPE).alias("new_consumption"),
        F.col("version").alias("new_version"),
        F.to_date("timestamp").alias("day"),
    )
    newer = F.col("new_version").isNotNull() & (
        F.col("version").isNull() | (F.col("new_version") > F.col("version"))
    )
    return current.join(updates, [*KEY, "day"], "full_outer").select(
        F.coalesce(F.col("id"), reading_id(F.col("nmi"), F.col("timestamp"))).alias("id"),
        *KEY,
        F.when(newer, F.col("new_consumption")).otherwise(F.col("consumption")).alias("consumption"),
        F.when(newer, F.col("new_version")).otherwise(F.col("version")).alias("version"),
        "day",
    )


def latest_per_key(updates: DataFrame) -> DataFrame:
    """For each key, the consumption with the greatest version."""
    return updates.groupBy(*KEY).agg(
        F.max_by("consumption", "version").alias("consumption"), F.max("version").alias("version")
    )
