"""Text cleaning expressions: NA tokens, Unicode white space, case folding and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw field values that mean "missing" in the delivered CSV feeds (exact match).
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# The Unicode White_Space code points: tab, LF, VT, FF, CR, space, NEL, NBSP, Ogham space,
# U+2000..U+200A, line and paragraph separators, narrow NBSP, medium math space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "    　"
)

# Digits alone that fit a signed 64-bit integer. Such values are cast as they are, which takes a
# fraction of the time of trimming and taking them apart.
PLAIN_DIGITS = r"^[0-9]{1,18}\z"

# Names that are in title case already.
TITLE_CASE = r"^[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"
# Lower-cased names of letters, spaces, hyphens and apostrophes, which nearly all names are.
PLAIN_NAME = r"^[\p{L} '-]*+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """Null when the raw value is one of the NA tokens, else the value unchanged."""
    c = col_of(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def norm_lower(c: Column | str) -> Column:
    """Strip white space and lower-case; accents are kept."""
    return F.lower(strip_ws(c))


def title_words(c: Column | str) -> Column:
    """Strip white space, then upper-case the first letter of each run of letters and
    lower-case the rest: 'diaz-ruiz' gives 'Diaz-Ruiz', "o'neil" gives "O'Neil".

    Spark's initcap only starts a word after a space, so a space is inserted after every
    non-letter, initcap runs, and the inserted spaces are removed again: each non-letter
    is immediately followed by its own inserted space, so removing one space after each
    non-letter, left to right, restores the original characters. Plain names only need this
    for two characters, and replacing these as they are is several times faster.
    """
    c = col_of(c)
    lower = F.lower(strip_ws(c))
    plain = lower
    for mark in ("-", "'"):
        plain = F.replace(plain, F.lit(mark), F.lit(f"{mark} "))
    plain = F.initcap(plain)
    for mark in ("-", "'"):
        plain = F.replace(plain, F.lit(f"{mark} "), F.lit(mark))
    marked = F.regexp_replace(lower, r"(\P{L})", "$1 ")
    restored = F.regexp_replace(F.initcap(marked), r"(\P{L}) ", "$1")
    return F.when(c.rlike(TITLE_CASE), c).when(lower.rlike(PLAIN_NAME), plain).otherwise(restored)
