"""Row ids for the readings table.

A row inserted by a load gets a name-based UUID (the MD5 form of RFC 4122,
version 3) derived from its key. The id is as unique as the key, and, unlike a
random UUID, a recomputed partition after a lost executor or a replayed batch
assigns exactly the same id again, so loads stay idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed name space of the ids; part of the hashed name.
ID_NAMESPACE = "meter_readings"


def reading_id(nmi: Column, timestamp: Column) -> Column:
    """UUID text for the reading of ``nmi`` on the day of ``timestamp``."""
    h = F.md5(F.concat_ws("|", F.lit(ID_NAMESPACE), nmi, F.date_format(timestamp, "yyyyMMdd")))
    return uuid_from_md5_hex(h)


def uuid_from_md5_hex(h: Column) -> Column:
    """Format 32 hex digits as a version-3 UUID (version and variant bits set)."""

    def part(start: int, length: int) -> Column:
        return F.substr(h, F.lit(start), F.lit(length))

    # The variant nibble keeps its two low bits and gets the high bits 10.
    variant = F.substr(F.lit("89ab89ab89ab89ab"), F.instr(F.lit("0123456789abcdef"), part(17, 1)), F.lit(1))
    return F.concat(
        part(1, 8), F.lit("-"),
        part(9, 4), F.lit("-3"),
        part(14, 3), F.lit("-"),
        variant, part(18, 3), F.lit("-"),
        part(21, 12),
    )
