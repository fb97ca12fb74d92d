"""The landing log: notifications of files arriving in the lake, delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landing_dedup(landed: DataFrame) -> DataFrame:
    """One row per landed file: first and last arrival and the number of landings.

    Copies of a notification share a ``landing_id`` and count once. The first
    landing is the earliest (ties: the smaller id); its sender is reported, or if
    unknown the first known sender of the file's later landings.
    """
    order = F.struct(F.col("landed_at"), F.col("landing_id"))
    return landed.groupBy("file_name").agg(
        F.min_by("landing_id", order).alias("first_landing_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("sender", F.when(F.col("sender").isNotNull(), order)).alias("sender"),
        F.count_distinct("landing_id").alias("landings"),
    )


def first_landing_order(landed: DataFrame) -> DataFrame:
    """Per file name, the time of its earliest landing (for ordering deliveries)."""
    return landed.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))


def hourly_landings(landings: DataFrame) -> DataFrame:
    """Per whole UTC hour with a landing: landings, distinct files and retries (attempt above 1).

    ``landings`` must hold one row per landing.
    """
    hour = F.window("landed_at", "1 hour").start
    return landings.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
