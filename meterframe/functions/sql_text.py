"""Upsert statements for the readings table: rendering and recognising them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.numbers import CONSUMPTION_TYPE, number_form, parse_decimal

# The one statement form a delivered script may hold, per line:
#   INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('<nmi>', '<yyyyMMdd>', <c>)
#   ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = <c>;
# (on a single line, one space between the two parts). Quotes inside <nmi> are doubled.
UPSERT_PREFIX = "INSERT INTO {table}(nmi, timestamp, consumption) VALUES("
UPSERT_MIDDLE = ") ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = "


def upsert_pattern(table: str = "meter_readings") -> str:
    """Regular expression with groups nmi (quoted form), date, value, value again."""
    return (
        r"^INSERT INTO " + table + r"\(nmi, timestamp, consumption\) VALUES\("
        r"'([^']*+(?:''[^']*+)*+)', '([^']*)', ([^,()]*)\)"
        r" ON CONFLICT \(nmi, timestamp\) DO UPDATE SET consumption = (.*);\z"
    )


def quote_sql_text(text: Column) -> Column:
    """Double every single quote, as inside a SQL string literal."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def render_upsert(nmi: Column, day_text: Column, value_text: Column, table: str = "meter_readings") -> Column:
    """The upsert statement for one reading; the NMI is quoted safely."""
    return F.concat(
        F.lit(UPSERT_PREFIX.format(table=table) + "'"),
        quote_sql_text(nmi),
        F.lit("', '"),
        day_text,
        F.lit("', "),
        value_text,
        F.lit(UPSERT_MIDDLE),
        value_text,
        F.lit(";"),
    )


def parse_upsert(line: Column, table: str = "meter_readings") -> dict[str, Column]:
    """Recognise one canonical upsert statement.

    Returns the columns ``nmi`` (quotes undoubled), ``timestamp`` (midnight),
    ``consumption`` and ``reason`` (null when the statement applies).
    """
    pat = upsert_pattern(table)
    matched = line.rlike(pat)
    quoted = F.regexp_extract(line, pat, 1)
    nmi = F.replace(quoted, F.lit("''"), F.lit("'"))
    date = parse_yyyymmdd(F.regexp_extract(line, pat, 2))
    first, second = F.regexp_extract(line, pat, 3), F.regexp_extract(line, pat, 4)
    v1 = parse_decimal(first, CONSUMPTION_TYPE, trim=False)
    v2 = parse_decimal(second, CONSUMPTION_TYPE, trim=False)
    # Both values must be the same number, compared before rounding to the table's scale.
    same_number = (first == second) | (number_form(first) == number_form(second))
    reason = (
        F.when(~matched, F.lit("bad_statement"))
        .when((F.length(nmi) < 1) | (F.length(nmi) > 10), F.lit("bad_nmi"))
        .when(date.isNull(), F.lit("bad_timestamp"))
        .when(v1.isNull() | v2.isNull() | ~same_number, F.lit("bad_consumption"))
    )
    return {
        "nmi": F.when(matched, nmi),
        "timestamp": date.cast("timestamp_ntz"),
        "consumption": v1,
        "reason": reason,
    }
