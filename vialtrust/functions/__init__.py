"""Column expressions shared by every layer of the job."""

from vialtrust.functions.dates import parse_date
from vialtrust.functions.hashing import raw_record, record_key, row_hash
from vialtrust.functions.ids import id_number, is_valid_id
from vialtrust.functions.numbers import pct, ratio, round_half_up, rounded_ratio, whole_number
from vialtrust.functions.text import NA_TOKENS, WHITESPACE, na_to_null, norm_lower, strip_ws, title_words

__all__ = [
    "NA_TOKENS",
    "WHITESPACE",
    "id_number",
    "is_valid_id",
    "na_to_null",
    "norm_lower",
    "parse_date",
    "pct",
    "ratio",
    "raw_record",
    "record_key",
    "round_half_up",
    "rounded_ratio",
    "row_hash",
    "strip_ws",
    "title_words",
    "whole_number",
]
