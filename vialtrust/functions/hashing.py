"""Row fingerprints over the raw required fields of a feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialtrust.functions.text import col_of

# How a null field is written inside the fingerprinted record.
NULL_TOKEN = "nan"
FIELD_SEPARATOR = "|"


def raw_record(columns: Sequence[Column | str]) -> Column:
    """Fields joined by '|', a null field written as 'nan'."""
    return F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(col_of(c), F.lit(NULL_TOKEN)) for c in columns])


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the UTF-8 raw record."""
    return F.md5(raw_record(columns))


def record_key(columns: Sequence[Column | str]) -> Column:
    """Digest that only equal records share, nulls told apart from texts. In the row hash,
    a separator inside a field can make different records look the same."""
    return F.sha2(F.to_json(F.struct(*[col_of(c).alias(f"c{k}") for k, c in enumerate(columns)])), 256)
