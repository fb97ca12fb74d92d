"""Exact decimal parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

CONSUMPTION_TYPE = "decimal(28,6)"
VALUE_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"


def parse_decimal(text: Column, type_name: str = CONSUMPTION_TYPE, trim: bool = True) -> Column:
    """Parse a decimal number exactly, rounding half up to the type's scale.

    Anything that is not a plain number (blank, text, NaN, infinity) or that
    overflows the type gives null.
    """
    t = F.trim(text) if trim else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


def number_form(text: Column) -> Column:
    """The same struct for all ways to write a decimal number, however many digits it has.

    It holds the sign, the digits without zeros at either end, and the power of ten of the last one.
    """
    whole, fraction, exponent = (
        F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", group) for group in (1, 2, 3)
    )
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    significant = F.regexp_replace(digits, "0+$", "")
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    power += F.length(digits) - F.length(significant) - F.length(fraction)
    is_zero = significant == ""
    return F.struct(
        (text.startswith("-") & ~is_zero).alias("negative"),
        significant.alias("digits"),
        F.when(is_zero, 0).otherwise(power).alias("power"),
    )


# Characters a plain decimal number field may hold (besides the separators).
NUMBER_CHARS = "0123456789+-.eE "


def parse_number_field(text: Column, type_name: str = VALUE_TYPE) -> Column:
    """A value field as an exact decimal: a plain ASCII number, optionally space-padded.

    Equivalent to matching ``DECIMAL_PATTERN`` after trimming spaces, but cheaper
    per field: a character filter rejects anything but digits, signs, points,
    exponents and spaces (so no non-ASCII digits or tabs), and the cast rejects
    any other misplacement.
    """
    return F.when(F.translate(text, NUMBER_CHARS, "") == "", F.trim(text).try_cast(type_name))


def decimal_text(value: Column) -> Column:
    """Plain text of a decimal with trailing zeros trimmed, keeping one fractional digit.

    ``12.500000`` becomes ``12.5`` and ``3.000000`` becomes ``3.0``; no exponent is
    ever written.
    """
    s = value.cast("string")
    trimmed = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
