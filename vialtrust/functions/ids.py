"""Citizen-ID validation: trimmed ASCII digits that fit a signed 64-bit integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialtrust.functions.text import PLAIN_DIGITS, col_of, strip_ws


def id_number(raw: Column | str) -> Column:
    """The citizen ID as a number, or null when the raw value is not a valid ID.

    Valid means: after trimming Unicode white space, only ASCII digits and at most
    9223372036854775807. Leading zeros are dropped ('007' gives 7).
    """
    raw = col_of(raw)
    t = strip_ws(raw)
    # Nearly all values are plain digits, which need no trimming.
    return F.when(raw.rlike(PLAIN_DIGITS), raw.try_cast("bigint")).when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def is_valid_id(raw: Column | str) -> Column:
    """True when the raw ID passes the valid-ID rule; false for null."""
    return id_number(col_of(raw)).isNotNull()
