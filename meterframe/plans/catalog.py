"""Reading the input tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterframe.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The Parquet table ``name`` as the source path of a stream, whether it is one file or a folder of files.

    The braces make it a pattern: Spark takes a plain path for a folder and refuses to stream a file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))
