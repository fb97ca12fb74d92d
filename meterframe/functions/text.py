"""Column expressions for raw delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record indicators of the interval meter data file format: file header, channel
# header, interval day, interval quality, meter read event, end of file.
RECORD_TYPES = ("100", "200", "300", "400", "500", "900")


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte order mark."""
    no_cr = F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), F.substr(no_cr, F.lit(2))).otherwise(no_cr)


def fields(line: Column, sep: str = ",") -> Column:
    """Split on a delimiter, keeping trailing empty fields and without quote handling."""
    return F.split(line, sep, -1)


def record_type(line: Column) -> Column:
    """The first comma-separated field of a cleaned line."""
    return F.substring_index(line, ",", 1)


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""
