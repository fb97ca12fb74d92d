"""Flattened interval records: ``nmi,interval_length,300,date,v1,...`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import parse_number_field
from meterframe.functions.text import fields


def scan_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flattened records with an explicit layout (no schema inference).

    Returns ``nmi, interval_length, interval_date, fields`` where ``fields`` are
    the value and trailer fields after the date, as text. Every line keeps all
    its fields, however wide.
    """
    t = fields(F.col("value"))
    return spark.read.text(path).select(
        F.get(t, 0).alias("nmi"),
        F.get(t, 1).try_cast("int").alias("interval_length"),
        parse_yyyymmdd(F.get(t, 3)).alias("interval_date"),
        F.slice(t, 5, F.size(t)).alias("fields"),
    )


def leading_values(fields_col, width: int):
    """The first ``width`` fields as decimals; null when one is blank or text."""
    toks = F.slice(fields_col, 1, width)
    return F.transform(toks, lambda x: parse_number_field(x))
