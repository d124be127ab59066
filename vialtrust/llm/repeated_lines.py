"""Removes lines that many documents share, keeping them in one document.

Most lines occur once, and they should neither be shuffled nor counted exactly. Two Bloom
filters sort them out: one holds the lines seen at least once, the other those seen again.
Only lines that the second one knows are hashed exactly, shuffled and counted. The filters
have a fixed size. In a collection with far more lines they let more single lines through
to the exact count, so the work grows towards that of counting all lines and the result
stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from vialtrust.llm.storage import stored

#: Each filter has 2**(10 + 18) bits, 32 MB, cut into 1024 shards that are built separately.
_SHARD_BITS, _SLOT_BITS = 10, 18
_SHARD_SLOTS = 1 << _SLOT_BITS
#: A task passes its line hashes on when it holds so many.
_HELD = 2_000_000
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(text: Column, least_chars: int) -> Column:
    """A hash of each line, null where the trimmed line is too short.

    `lower` also folds letters beyond A-Z. Equal keys still have equal hashes, which is all
    that a filter needs.
    """

    def hashed(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_BLANKS))
        return F.when(F.length(trimmed) >= least_chars, F.xxhash64(F.lower(trimmed)))

    return F.transform(_lines(text), hashed)


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard of each hash and its two slots there."""
    bits = hashes.view(np.uint64)
    within = np.uint64(_SHARD_SLOTS - 1)
    first, second = bits & within, (bits >> np.uint64(_SLOT_BITS)) & within
    return (bits >> np.uint64(64 - _SHARD_BITS)).astype(np.int64), first.astype(np.int64), second.astype(np.int64)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of a task's documents, by shard and each at most twice."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(parts).view(np.uint64))
        hashes = hashes[np.r_[True, True, hashes[2:] != hashes[:-2]][: len(hashes)]]
        shards = (hashes >> np.uint64(64 - _SHARD_BITS)).astype(np.int64)
        used, starts = np.unique(shards, return_index=True)
        groups = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(used) else []
        return pa.record_batch([pa.array(used, pa.int64()), pa.array(groups, pa.binary())], names=["shard", "hashes"])

    parts, held = [np.zeros(0, np.int64)], 0
    for batch in batches:
        found = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        parts.append(found.astype(np.int64))
        held += len(found)
        if held > _HELD:
            yield packed(parts)
            parts, held = [np.zeros(0, np.int64)], 0
    yield packed(parts)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both filters of one shard after the other; returns the one for lines seen again."""

    def finished(shard: int, again: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(again, bitorder="little").tobytes()
        return pa.record_batch([pa.array([shard], pa.int64()), pa.array([bits], pa.binary())], names=["shard", "bits"])

    current, once, again = None, np.zeros(0, bool), np.zeros(0, bool)
    for batch in batches:
        for shard, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if shard != current:
                if current is not None and again.any():
                    yield finished(current, again)
                current, once, again = shard, np.zeros(_SHARD_SLOTS, bool), np.zeros(_SHARD_SLOTS, bool)
            _, first, second = _slots(np.frombuffer(hashes, np.int64))
            slots, times = np.unique(np.concatenate([first, second]), return_counts=True)
            again[slots] |= once[slots] | (times > 1)
            once[slots] = True
    if current is not None and again.any():
        yield finished(current, again)


def seen_again(documents: DataFrame, least_chars: int) -> np.ndarray:
    """The bits of the filter that knows every line found in two documents or more."""
    hashes = F.array_compact(F.array_distinct(_line_hashes(F.col("text"), least_chars)))
    parts = documents.select(hashes.alias("hashes")).mapInArrow(_by_shard, "shard long, hashes binary")
    shards = parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(_fill, "shard long, bits binary")
    bits = np.zeros((1 << _SHARD_BITS, _SHARD_SLOTS // 8), np.uint8)
    for row in shards.collect():
        bits[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspected(documents: DataFrame, hashes: Column, bits: np.ndarray) -> Column:
    """Places of the lines that the filter knows, counted from 0."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def probe(rows: pa.Array) -> pa.Array:
        flat = rows.flatten()
        known = flat.is_valid().to_numpy(zero_copy_only=False)
        shard, first, second = _slots(flat.fill_null(0).to_numpy(zero_copy_only=False))
        for slot in (first, second):
            known = known & ((shared.value[shard, slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
        ends = np.r_[0, np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
        places = np.flatnonzero(known)
        offsets = np.searchsorted(places, ends)
        within = places - np.repeat(ends[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(within, pa.int32()))

    return F.arrow_udf(probe, ArrayType(IntegerType()))(hashes)


def drop_repeated_lines(documents: DataFrame, *, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """Drop lines shared by `least_documents` or more, except in the one with the largest id.

    Lines are equal when they match after trimming ASCII white space and lower-casing A-Z.
    Lines shorter than `least_chars` characters always stay. `documents` has doc_id and
    text; other columns are ignored. Returns for each row doc_id, the lines left as text
    joined by line feeds, n_lines (before dropping) and n_dropped. Null and empty texts
    are one empty line. Rows with the same id, or without any, count as one document,
    and a missing id is smaller than all others. All occurrences within the document that
    keeps a line stay.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    bits = seen_again(rows, least_chars)
    hashes = _line_hashes(F.col("text"), least_chars)
    suspects = rows.select("doc_id", "text_hash", _lines(F.col("text")).alias("lines"), _suspected(rows, hashes, bits).alias("places"))

    def exact(place: Column) -> Column:
        key = F.translate(F.btrim(F.get("lines", place), F.lit(_BLANKS)), _UPPER, _LOWER)
        return F.struct(place.alias("place"), F.unhex(F.sha2(key, 256)).alias("key"))

    found = suspects.where(F.size("places") > 0).select("doc_id", "text_hash", F.explode(F.transform("places", exact)).alias("line"))
    occurrences = stored(found.select("doc_id", "text_hash", "line.*"), "suspected-lines")
    holders = occurrences.select("key", "doc_id").distinct()
    counted = holders.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    # Stored on its own, so that Spark can split a very common line in the join below.
    repeated = stored(counted.where(F.col("n") >= least_documents), "repeated-lines")
    elsewhere = occurrences.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = elsewhere.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("dropped"))
    same = rows["doc_id"].eqNullSafe(dropped["doc_id"]) & (rows["text_hash"] == dropped["text_hash"])
    joined = rows.join(dropped, same, "left").select(rows["doc_id"], "text", "dropped")
    lines = _lines(F.col("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n"))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
