"""Daily-reading files delivered by other systems, as CSV lines or SQL upsert scripts.

The input is a lines table (``file_name, line_no, line``). ``.csv`` files hold
``nmi,yyyyMMdd,consumption`` lines, optionally under a header line
``nmi,timestamp,consumption``; ``.sql`` files hold one upsert statement per
line, with ``--`` comment lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import parse_decimal
from meterframe.functions.sql_text import parse_upsert
from meterframe.functions.text import fields

CSV_HEADER = "nmi,timestamp,consumption"

# The declared schema of a reading CSV line; fields are typed by it, never inferred.
CSV_READING_SCHEMA = StructType(
    [
        StructField("nmi", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("consumption", DecimalType(28, 6)),
    ]
)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def csv_lines(deliveries: DataFrame) -> DataFrame:
    """Lines of the CSV files, without a trailing CR, blank lines or a first-line header."""
    df = deliveries.where(F.col("file_name").endswith(".csv")).select(
        "file_name", "line_no", _strip_cr(F.col("line")).alias("line")
    )
    return df.where(~_is_blank(F.col("line")) & ~((F.col("line_no") == 1) & (F.col("line") == CSV_HEADER)))


def sql_lines(deliveries: DataFrame) -> DataFrame:
    """Lines of the SQL scripts, without a trailing CR, blank lines or ``--`` comments."""
    df = deliveries.where(F.col("file_name").endswith(".sql")).select(
        "file_name", "line_no", _strip_cr(F.col("line")).alias("line")
    )
    return df.where(~_is_blank(F.col("line")) & ~F.col("line").startswith("--"))


def parse_csv_readings(lines: DataFrame) -> DataFrame:
    """Typed fields of CSV reading lines and the first rule each line breaks.

    ``reason`` is ``bad_fields`` (not exactly three fields), ``bad_nmi`` (empty or
    over 10 characters), ``bad_timestamp`` (not a real yyyyMMdd date) or
    ``bad_consumption`` (not a number once trimmed); null for a good line.
    """
    t = fields(F.col("line"))
    types = {f.name: f.dataType for f in CSV_READING_SCHEMA.fields}
    nmi = F.get(t, 0).cast(types["nmi"])
    ts = parse_yyyymmdd(F.get(t, 1)).cast(types["timestamp"])
    consumption = parse_decimal(F.get(t, 2), types["consumption"].simpleString(), trim=True)
    reason = (
        F.when(F.size(t) != 3, F.lit("bad_fields"))
        .when(nmi.isNull() | (F.length(nmi) < 1) | (F.length(nmi) > 10), F.lit("bad_nmi"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(consumption.isNull(), F.lit("bad_consumption"))
    )
    return lines.select(
        "file_name",
        "line_no",
        nmi.alias("nmi"),
        ts.alias("timestamp"),
        consumption.alias("consumption"),
        reason.alias("reason"),
    )


def parse_sql_upserts(lines: DataFrame, table: str = "meter_readings") -> DataFrame:
    """Recognised upserts of SQL script lines; ``reason`` is null when the line applies."""
    p = parse_upsert(F.col("line"), table)
    return lines.select(
        "file_name",
        "line_no",
        p["nmi"].alias("nmi"),
        p["timestamp"].alias("timestamp"),
        p["consumption"].alias("consumption"),
        p["reason"].alias("reason"),
    )
