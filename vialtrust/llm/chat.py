"""Chat training text with a loss mask, assembled from whole columns of bytes.

A turn is written as `### role: text</turn>` and a line break. A backslash in front of
every `#`, `<`, `:` and backslash of roles and contents keeps them from being read as
markup and is taken out again by the reader. For a batch of turns the lengths of all
segments are computed first; their running sum says where each byte goes, and headers and
contents are scattered into one buffer that becomes the output column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.llm.words import byte_class, text_buffer

LEARNED_ROLE = "assistant"
ESCAPED = byte_class(b"#<:\\")
OPENING, BETWEEN, CLOSING = b"### ", b": ", b"</turn>\n"
_PARTS = "conv_id long, part long, n_turns long, text string, loss_starts array<int>, loss_stops array<int>"
_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.S)


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a column, with a backslash before every escaped byte."""
    body, ends = text_buffer(column)
    marked = ESCAPED[body]
    shift = np.r_[0, np.cumsum(marked)]
    out = np.full(len(body) + shift[-1], ord("\\"), np.uint8)
    out[np.arange(len(body)) + shift[1:]] = body
    return out, ends + shift[ends]


def _scatter(out: np.ndarray, places: np.ndarray, body: np.ndarray, ends: np.ndarray) -> None:
    """Copy row i of `body` to `out[places[i]:]`, all rows at once."""
    out[np.repeat(places - ends[:-1], np.diff(ends)) + np.arange(len(body))] = body


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Formatted bytes of all turns, and where each turn, content and content end lies."""
    role, role_ends = _escaped(roles)
    text, text_ends = _escaped(texts)
    fixed = [np.frombuffer(x, np.uint8) for x in (OPENING, BETWEEN, CLOSING)]
    lengths = np.diff(role_ends) + np.diff(text_ends) + sum(map(len, fixed))
    turns = np.r_[0, np.cumsum(lengths)]
    role_at = turns[:-1] + len(OPENING)
    text_at = role_at + np.diff(role_ends) + len(BETWEEN)
    text_to = text_at + np.diff(text_ends)
    out = np.empty(turns[-1], np.uint8)
    for places, piece in zip((turns[:-1], text_at - len(BETWEEN), text_to), fixed, strict=True):
        out[places[:, None] + np.arange(len(piece))] = piece
    _scatter(out, role_at, role, role_ends)
    _scatter(out, text_at, text, text_ends)
    return out, turns, text_at, text_to


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = (), -1
    for batch in batches:
        ids = batch.column(0).to_pylist()
        if not ids:
            continue
        roles = batch.column(1).fill_null("")
        out, turns, text_at, text_to = assemble(roles, batch.column(2))
        first = [k for k, x in enumerate(ids) if k == 0 or x != ids[k - 1]]
        rows = np.array([*first, len(ids)])
        chars = np.r_[0, np.cumsum((out & 0xC0) != 0x80)]
        learned = np.flatnonzero(np.array([role == LEARNED_ROLE for role in roles.to_pylist()]))
        base = chars[turns[rows[np.searchsorted(rows, learned, "right") - 1]]]
        ends = pa.array(np.searchsorted(learned, rows).astype(np.int32))
        parts = []
        for k in first:
            part = part + 1 if (ids[k],) == last else 0
            last = (ids[k],)
            parts.append(part)
        offsets = pa.py_buffer(turns[rows].astype(np.int64))
        text = pa.LargeStringArray.from_buffers(len(first), offsets, pa.py_buffer(out))
        yield pa.record_batch(
            [
                pa.array([ids[k] for k in first], pa.int64()),
                pa.array(parts, pa.int64()),
                pa.array(np.diff(rows)),
                text.cast(pa.string()),
                pa.ListArray.from_arrays(ends, pa.array((chars[text_at[learned]] - base).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array((chars[text_to[learned]] - base).astype(np.int32))),
            ],
            names=["conv_id", "part", "n_turns", "text", "loss_starts", "loss_stops"],
        )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), turns in order.

    Returns conv_id, part, n_turns, text, and the spans of `text`, in characters, that the
    loss covers: the contents of LEARNED_ROLE. A conversation is one row; one that doesn't
    fit into a batch goes on in further parts, so its length is not bounded by memory. Null
    roles and texts count as empty, rows without a conversation form one of their own, and
    equal turn numbers are ordered by role and text. Other columns are not read.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, _PARTS)


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and contents of formatted text."""
    return [(_plain(role), _plain(content)) for role, content in _TURN.findall(text)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _READ.split(", ")]
    current, state = (), None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if (row["conv_id"],) != current:
                done += [state] if state else []
                current = (row["conv_id"],)
                state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, content in read_turns(row["text"]):
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode())
            for start, stop in zip(row["loss_starts"], row["loss_stops"], strict=True):
                learned = _plain(row["text"][start:stop])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(row["text"])
        yield _digest_rows(done, names)
    yield _digest_rows([state] if state else [], names)


def _digest_rows(done: list[list], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
    columns = zip(*plain, strict=True) if plain else [()] * len(names)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and fingerprint what they say.

    Returns per conversation: conv_id, n_turns, turns_sha256 (role and text of each turn, a
    line break after both), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars. Parts are read as a stream, so memory doesn't grow with a conversation.
    """
    parts = formatted.select("conv_id", "part", "text", "loss_starts", "loss_stops")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_digests, _READ)
