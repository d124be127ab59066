"""Numeric casts and exactly rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialtrust.functions.text import PLAIN_DIGITS, col_of, strip_ws

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def whole_number(raw: Column | str) -> Column:
    """Trimmed value as a bigint when it reads as a decimal number with no fractional part
    ('3', ' 4', '3.0' give 3, 4, 3); null otherwise ('2.5', 'abc', or too large)."""
    raw = col_of(raw)
    t = strip_ws(raw)
    return F.when(raw.rlike(PLAIN_DIGITS), raw.try_cast("bigint")).when(
        t.rlike(_WHOLE_NUMBER), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """scale * numerator / denominator rounded half up to 2 places, null when the
    denominator is 0 or null. Uses integer arithmetic, so ties round exactly."""
    n, d = col_of(numerator).cast("long"), col_of(denominator).cast("long")
    twice = F.lit(200 * scale) * n + d
    whole = (twice - F.pmod(twice, F.lit(2) * d)) / (F.lit(2) * d)
    return F.when(d > 0, (whole / F.lit(100.0)).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage 100 * n / d rounded half up to 2 places; null when d is 0."""
    return rounded_ratio(numerator, denominator, scale=100)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded fraction n / d; null when d is 0."""
    n, d = col_of(numerator), col_of(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round a double half up to the given places (ties measured on the shortest decimal form)."""
    return F.round(col_of(c).cast("double"), places)
