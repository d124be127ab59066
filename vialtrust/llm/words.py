"""Words of whole Arrow columns as numpy arrays of 64-bit hashes.

A column of texts is one UTF-8 buffer. Word boundaries are found on all its bytes at once,
and a word's hash is a difference of two prefix sums of a polynomial, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
#: Bytes hashed at a time, unless a single word is longer.
PIECE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_class(members: bytes, *, but: bool = False) -> np.ndarray:
    """A 256-entry table that is true for the bytes in `members` (or for all others)."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if but else table


#: Words between blanks: everything but space, tab, line feed, vertical tab, form feed, return.
BETWEEN_BLANKS = byte_class(b" \t\n\x0b\x0c\r", but=True)
#: Letters, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = byte_class(
    bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
)


@dataclass(frozen=True)
class Words:
    """Words of a block of rows: `hashes[offsets[i]:offsets[i + 1]]` are those of row i."""

    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and its row offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return body, ends - ends[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about `size` bytes: first row, bytes, row offsets.

    Memory stays in proportion to `size` or the longest text, not to the column.
    """
    body, ends = text_buffer(texts)
    first, rows = 0, len(ends) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, body[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def spans(body: np.ndarray, ends: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of the maximal runs of `members` that stay within a row."""
    inside = members[body]
    if not len(body):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(body) + 1, bool)
    edge[ends] = True
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    return (
        np.flatnonzero(inside & (~before | edge[:-1])),
        np.flatnonzero(inside & (~after | edge[1:])) + 1,
    )


def _powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo 2**64."""
    power = np.full(count, base, np.uint64)
    power[0] = 1
    return np.multiply.accumulate(power, out=power)


_POWERS, _INVERSES = _powers(_BASE, PIECE_BYTES + 1), _powers(_INVERSE, PIECE_BYTES + 1)


def hashed(body: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs `starts[i]:stops[i]`, lower-casing A-Z.

    The runs are in order and don't overlap. Every byte takes several 64-bit numbers on the
    way, so the bytes are taken in pieces of whole runs.
    """
    values = _BYTE_VALUES.copy()
    values[0x41:0x5B] = values[0x61:0x7B]
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, begin + PIECE_BYTES, "right")))
        piece = body[begin : stops[last - 1]]
        power = _POWERS if len(piece) <= PIECE_BYTES else _powers(_BASE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
        at = starts[first:last] - begin
        found[first:last] = (sums[stops[first:last] - begin] - sums[at]) * _INVERSES[at]
        first = last
    return mix(found)


def words(body: np.ndarray, ends: np.ndarray, members: np.ndarray) -> Words:
    """Hashed words of a block of rows."""
    starts, stops = spans(body, ends, members)
    return Words(hashed(body, starts, stops), np.searchsorted(starts, ends))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, rows ignored."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)
