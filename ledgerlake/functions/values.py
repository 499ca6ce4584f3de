"""Column helpers for values: UTC dates, identifiers and name keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_standard_duns(duns: Column) -> Column:
    """True when the identifier is exactly nine ASCII digits."""
    return duns.rlike(r"^[0-9]{9}\z")


def repaired_duns(duns: Column) -> Column:
    """Hyphens and spaces removed, then one to nine digits left-padded to nine; else null."""
    stripped = F.regexp_replace(duns, "[- ]", "")
    return F.when(stripped.rlike(r"^[0-9]{1,9}\z"), F.lpad(stripped, 9, "0"))
