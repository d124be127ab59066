"""Words of UTF-8 texts by translating bytes and splitting, both of which run in C."""

from __future__ import annotations

import pyarrow as pa

_NOT_ASCII = bytes(range(0x80, 0x100))
_LOWER = bytes(range(0x61, 0x7B))


def word_table(*, digits: bool) -> bytes:
    """A 256-byte table that lower-cases A-Z and turns every byte between words into a blank.

    Words are runs of ASCII letters and of all characters beyond ASCII, with `digits` also
    of 0-9. In UTF-8, a byte below 0x80 never stands inside another character.
    """
    table = bytearray(b" " * 256)
    for byte in _LOWER + _NOT_ASCII + (b"0123456789" if digits else b""):
        table[byte] = byte
    table[0x41:0x5B] = _LOWER
    return bytes(table)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of a column as bytes; null counts as empty."""
    return texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()
