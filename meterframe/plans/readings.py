"""Jobs over the readings table, delivered reading files and the landing log.

Each job takes the session and a folder of Parquet tables holding
``meter_readings``, ``reading_deliveries`` and ``landed_files``, and returns its
result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators import analytics, landing, tables
from meterframe.plans.catalog import read_table

READINGS_TABLE = "meter_readings"
DELIVERIES_TABLE = "reading_deliveries"
LANDINGS_TABLE = "landed_files"

# Meters and days of the standing lookup report: the multi-channel site, a
# residential meter, a meter id with a quote, one written in lower case and one
# that does not exist.
LOOKUP_NMIS = ("ZH40000001", "ZQ00000001", "ZQ'0000007", "zq00000002", "NOSUCHNMI0")
LOOKUP_START = dt.date(2025, 10, 6)
LOOKUP_END = dt.date(2025, 10, 19)


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV reading lines checked against the readings table's rules."""
    return tables.conform_delivered_csv(read_table(spark, tables_dir, DELIVERIES_TABLE))


def append_readings_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.append_readings(
        read_table(spark, tables_dir, READINGS_TABLE), read_table(spark, tables_dir, DELIVERIES_TABLE)
    )


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table after bulk-loading the delivered CSV files, each all or nothing."""
    return append_readings_report(spark, tables_dir)[0]


def apply_upsert_scripts_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.apply_upsert_scripts(
        read_table(spark, tables_dir, READINGS_TABLE), read_table(spark, tables_dir, DELIVERIES_TABLE)
    )


def apply_upsert_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table after running the delivered upsert scripts in order."""
    return apply_upsert_scripts_report(spark, tables_dir)[0]


def upsert_daily_readings_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings table after the upsert, and the daily readings whose meter it can't hold."""
    from meterframe.plans.daily import daily_last_readings

    updates = daily_last_readings(spark, tables_dir)
    fits = tables.fits_table("nmi")
    merged = tables.merge_readings(read_table(spark, tables_dir, READINGS_TABLE), updates.where(fits))
    return merged, updates.where(~fits)


def upsert_daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table after upserting the daily readings computed from the interval data files."""
    return upsert_daily_readings_report(spark, tables_dir)[0]


def landing_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file from the at-least-once landing log."""
    return landing.landing_dedup(read_table(spark, tables_dir, LANDINGS_TABLE))


def lookup_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing lookup report: a few meters over two weeks."""
    return analytics.lookup_meter(
        read_table(spark, tables_dir, READINGS_TABLE), LOOKUP_NMIS, LOOKUP_START, LOOKUP_END
    )


def rollup_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly consumption per meter."""
    return analytics.rollup_consumption(read_table(spark, tables_dir, READINGS_TABLE), "week")


def rollup_consumption_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumption per meter."""
    return analytics.rollup_consumption(read_table(spark, tables_dir, READINGS_TABLE), "month")
