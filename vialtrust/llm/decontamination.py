"""Benchmark text in training documents, found through a positional inverted index.

`build_index` stores the postings of every word of the corpus. The corpus is cut into
shards of whole documents; a shard keeps, for each of its terms, the sorted positions of
the term, where positions run through all documents of the shard. Phrases are then looked
up in every shard independently: the rarest term's list gives the possible places, and the
lists of the other terms, shifted by their offset in the phrase, are intersected with it in
order of length until nothing or an exact match is left. Neither step moves text between
executors, and a match costs as much as the phrase's rarest word is common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.llm.storage import stored
from vialtrust.llm.words import LETTERS_AND_DIGITS, blocks, words

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in so many on.
CONTAMINATED_ONE_IN = 20
#: Benchmark words looked up at a time; a larger benchmark takes several passes.
BLOCK_PHRASE_WORDS = 1_000_000
SHARD_BYTES = 4 << 20
#: A shard takes megabytes. Parquet would by default gather at least 100 of them before it
#: writes a row group, and Spark reads the arrays of a row group at once.
SHARD_STORAGE = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

_INDEX = (
    "documents array<long>, row_ids array<long>, lengths array<int>, "
    "terms array<long>, counts array<int>, positions array<int>"
)
_HITS = "doc_id long, row_id long, item_id long, start int, stop int"


def _list_of(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), pa.array(values, kind))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column(0), batch.column(1)
        for first, body, ends in blocks(batch.column(2), SHARD_BYTES):
            found = words(body, ends, LETTERS_AND_DIGITS)
            lengths = np.diff(found.offsets)
            order = np.argsort(found.hashes, kind="stable")
            ranked = found.hashes[order]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
            yield pa.record_batch(
                [
                    _list_of(ids.slice(first, len(lengths)), pa.int64()),
                    _list_of(rows.slice(first, len(lengths)), pa.int64()),
                    _list_of(lengths, pa.int32()),
                    _list_of(ranked[starts].view(np.int64), pa.int64()),
                    _list_of(np.diff(np.r_[starts, len(ranked)]), pa.int32()),
                    _list_of(order, pa.int32()),
                ],
                names=["documents", "row_ids", "lengths", "terms", "counts", "positions"],
            )


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positional index of all words of `documents` and return it.

    Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
    lower-cased. A null or empty text has no words but stays in the index with length 0.
    """
    rows = documents.select(
        F.col(id_column).cast("long"), F.monotonically_increasing_id(), F.col(text_column)
    )
    return stored(rows.mapInArrow(_shards, _INDEX), "index", **SHARD_STORAGE)


class Shard:
    """Postings of one shard, as numpy arrays."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def column(name: str) -> pa.Array:
            return batch.column(name)[row].values

        self.ids, self.row_ids = column("documents"), column("row_ids").to_numpy()
        self.ends = np.r_[0, np.cumsum(column("lengths").to_numpy())].astype(np.int64)
        self.terms = column("terms").to_numpy().view(np.uint64)
        self.offsets = np.r_[0, np.cumsum(column("counts").to_numpy())].astype(np.int64)
        self.positions = column("positions").to_numpy()

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the lists of `terms` start, and their lengths (0 for a term it lacks)."""
        if not len(self.terms):
            return np.zeros(terms.shape, np.int64), np.zeros(terms.shape, np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return self.offsets[at], np.where(self.terms[at] == terms, self.offsets[at + 1] - self.offsets[at], 0)

    def holds(self, starts: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the sorted list at `starts[i]` has `places[i]`: one binary search for each."""
        low, high = starts.copy(), starts + lengths
        last = high.copy()
        for _ in range(int(lengths.max(initial=0)).bit_length()):
            middle = (low + high) // 2
            less = (low < high) & (self.positions[np.minimum(middle, len(self.positions) - 1)] < places)
            high = np.where(less | (low >= high), high, middle)
            low = np.where(less, middle + 1, low)
        return (low < last) & (self.positions[np.minimum(low, len(self.positions) - 1)] == places)

    def expand(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of several lists, with the number of the list each comes from."""
        source = np.repeat(np.arange(len(lengths)), lengths)
        within = np.arange(len(source)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return source, self.positions[starts[source] + within].astype(np.int64)

    def exact(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of equal length (one per row) and the positions at which they start."""
        starts, lengths = self.lists(phrases)
        whole = np.flatnonzero(lengths.min(axis=1) > 0)
        starts, lengths = starts[whole], lengths[whole]
        rarest = np.argsort(lengths, axis=1, kind="stable")

        def pick(table: np.ndarray, k: int) -> np.ndarray:
            return table[np.arange(len(table)), rarest[:, k]]

        source, places = self.expand(pick(starts, 0), pick(lengths, 0))
        places = places - rarest[source, 0]
        for k in range(1, phrases.shape[1]):
            if not len(source):
                break
            fits = self.holds(pick(starts, k)[source], pick(lengths, k)[source], places + rarest[source, k])
            source, places = source[fits], places[fits]
        document = np.searchsorted(self.ends, places, "right") - 1
        inside = (places >= 0) & (places + phrases.shape[1] <= self.ends[np.minimum(document + 1, len(self.ends) - 1)])
        return whole[source[inside]], places[inside]

    def near(self, phrase: np.ndarray, within: int) -> np.ndarray:
        """Places of the phrase's rarest term that have all its other terms `within` words."""
        starts, lengths = self.lists(phrase)
        if not len(phrase) or not lengths.min():
            return np.zeros(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        places = np.sort(self.expand(starts[order[:1]], lengths[order[:1]])[1])
        for k in order[1:]:
            document = np.searchsorted(self.ends, places, "right") - 1
            others = self.positions[starts[k] : starts[k] + lengths[k]]
            at = np.searchsorted(others, np.maximum(places - within, self.ends[document]))
            reach = np.minimum(places + within, self.ends[document + 1] - 1)
            places = places[(at < len(others)) & (others[np.minimum(at, len(others) - 1)] <= reach)]
        return places


def _windows(found: np.ndarray, item: int) -> Iterator[tuple[int, int, np.ndarray]]:
    length = min(WINDOW_WORDS, len(found))
    for start in range(len(found) - length + 1 if length else 0):
        yield length, item, found[start : start + length]


def phrase_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[dict]:
    """The benchmark's windows by length, in blocks of bounded size."""
    block: dict[int, list] = {}
    held = 0
    rows = benchmark.select(F.col(id_column).cast("long"), F.col(text_column))
    for item, text in rows.where(f"{text_column} is not null").toLocalIterator():
        body = np.frombuffer(text.encode(), np.uint8)
        found = words(body, np.array([0, len(body)]), LETTERS_AND_DIGITS).hashes
        for length, owner, window in _windows(found, item):
            block.setdefault(length, []).append((owner, window))
            held += length
        if held >= BLOCK_PHRASE_WORDS * WINDOW_WORDS:
            yield _arrays(block)
            block, held = {}, 0
    yield _arrays(block)


def _arrays(block: dict[int, list]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {
        length: (np.array([x for x, _ in found], np.int64), np.stack([x for _, x in found]))
        for length, found in block.items()
    }


def _search(phrases: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal runs of words covered by windows of one item, per document."""
    for batch in batches:
        for row in range(batch.num_rows):
            shard = Shard(batch, row)
            items, starts, stops = [], [], []
            for length, (owners, windows) in phrases.value.items():
                source, places = shard.exact(windows)
                items.append(owners[source])
                starts.append(places)
                stops.append(places + length)
            items, starts, stops = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (items, starts, stops))
            document = np.searchsorted(shard.ends, starts, "right") - 1
            order = np.lexsort((starts, document, items))
            items, starts, stops, document = (x[order] for x in (items, starts, stops, document))
            new = np.ones(len(items), bool)
            new[1:] = (items[1:] != items[:-1]) | (document[1:] != document[:-1]) | (starts[1:] > stops[:-1])
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(items)][: len(first)] - 1
            document = document[first]
            yield pa.record_batch(
                [
                    shard.ids.take(pa.array(document)),
                    pa.array(shard.row_ids[document]),
                    pa.array(items[first]),
                    pa.array((starts[first] - shard.ends[document]).astype(np.int32)),
                    pa.array((stops[last] - shard.ends[document]).astype(np.int32)),
                ],
                names=["doc_id", "row_id", "item_id", "start", "stop"],
            )


def phrase_matches(index: DataFrame, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every run of document words that lies in windows of a benchmark item.

    A window is WINDOW_WORDS consecutive words of the item, or all of a shorter item.
    Returns (doc_id, row_id, item_id, start, stop) in word positions of the document.
    Null and empty items match nothing.
    """
    found = None
    for block in phrase_blocks(benchmark, id_column, text_column):
        shared = index.sparkSession.sparkContext.broadcast(block)
        part = index.mapInArrow(partial(_search, shared), _HITS)
        found = part if found is None else found.union(part)
    return found


def proximity_matches(index: DataFrame, phrase: str, within: int = 20) -> DataFrame:
    """Places at which all words of `phrase` stand near its rarest one, in any order.

    Returns (doc_id, row_id, position of the rarest word); no words match nothing.
    """
    body = np.frombuffer(phrase.encode(), np.uint8)
    terms = np.unique(words(body, np.array([0, len(body)]), LETTERS_AND_DIGITS).hashes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch, row)
                places = shard.near(terms, within)
                document = np.searchsorted(shard.ends, places, "right") - 1
                yield pa.record_batch(
                    [shard.ids.take(pa.array(document)), pa.array(shard.row_ids[document]), pa.array((places - shard.ends[document]).astype(np.int32))],
                    names=["doc_id", "row_id", "position"],
                )

    return index.mapInArrow(search, "doc_id long, row_id long, position int")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Judge every document by its words that lie in windows of benchmark items.

    Returns one row per document: doc_id, n_words, n_hit, item_ids (sorted as strings) and
    contaminated: some word is hit, and at least one in CONTAMINATED_ONE_IN. Null and empty
    texts have no words and are clean; rows that repeat an id are judged apart. Other
    columns are not read.
    """
    index = build_index(documents)
    sizes = index.select(
        F.explode(F.arrays_zip("documents", "row_ids", "lengths")).alias("d")
    ).select(F.col("d.documents").alias("doc_id"), F.col("d.row_ids").alias("row_id"), F.col("d.lengths").cast("long").alias("n_words"))
    runs = F.array_sort(F.collect_list(F.struct("start", "stop")))
    covered = F.aggregate(
        runs,
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reached")),
        lambda seen, run: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), run["stop"] - F.greatest(run["start"], seen["reached"]))).alias("hit"),
            F.greatest(seen["reached"], run["stop"]).alias("reached"),
        ),
        lambda seen: seen["hit"].cast("long"),
    )
    hits = (
        phrase_matches(index, benchmark)
        .groupBy("row_id")
        .agg(covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(hits, "row_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias("contaminated"),
    )
