"""Strict parsing and formatting of compact dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(text: Column) -> Column:
    """A real calendar date written as exactly eight digits, else null."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def yyyymmdd(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")
