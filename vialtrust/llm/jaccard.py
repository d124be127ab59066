"""Similarity join of documents on their sets of word shingles, by T-occurrence search.

Two documents link when their sets overlap by `threshold` of their union. A document of n
shingles must then share T = ceil(threshold * n) of them with a partner. As in DivideSkip,
its T - 1 longest inverted lists are set aside: a partner must show up in at least one of
the other, short lists. Those are merged by Spark, and what they bring up is probed against
the full sets.

- Lists are ranked by their length, counted over all documents in a table of hashed
  counters. Its size is fixed; shingles that share a counter only blur the ranking, which
  can be any order that all documents agree on. Passages that several documents share thus
  stay among the long lists.
- Most lists have one entry and link nothing. A filter of fixed size, made of the lists with
  several entries, keeps most of the others from being shuffled with their entries. In a
  corpus with far more lists it lets more of them through; the result stays the same.
- Documents with equal sets have one set identifier and count once in every list.
- A list first links its members to the one that is most like all others. Pairs are formed only between
  members that this has not connected, so a large group of near copies costs in proportion
  to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vialtrust.llm.components import components
from vialtrust.llm.storage import joined, stored
from vialtrust.llm.words import BETWEEN_BLANKS, blocks, mix, sequences, words

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Counters for the lengths of all lists: 32 MB, whatever the corpus size.
COUNTERS = 1 << 23
#: The counters are added up in so many slices.
SLICES = 128
#: The filter of lists with several entries has 2**(7 + 21) bits, 32 MB, cut into 128 shards.
_SHARD_BITS, _SLOT_BITS = 7, 21
SKETCH_WORDS = 16


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; texts below five words have one, or none."""
    for _, body, ends in blocks(texts):
        found = words(body, ends, BETWEEN_BLANKS)
        shingles = sequences(found.hashes, SHINGLE_WORDS)
        for start, stop in zip(found.offsets[:-1], found.offsets[1:], strict=True):
            if stop - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : stop - SHINGLE_WORDS + 1])
            elif stop > start:
                yield sequences(found.hashes[start:stop], int(stop - start))
            else:
                yield np.zeros(0, np.uint64)


def counter_of(shingles: np.ndarray) -> np.ndarray:
    """The counter that each shingle shares with others."""
    return (shingles >> np.uint64(20)) & np.uint64(COUNTERS - 1)


class ListLengths:
    """About how many documents hold a shingle: never too low, and too high by what shares its counter."""

    def __init__(self, counters: np.ndarray):
        self.counters = counters
        mean = float(counters.mean())
        #: Beyond this, a counter holds a shingle of several documents, not only chance neighbours.
        self.by_chance = max(1.0, mean + 4 * mean**0.5)

    def count(self, shingles: np.ndarray) -> np.ndarray:
        return self.counters[counter_of(shingles)]


def content_hash(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    total = int(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    return (total + len(shingles)) & 0xFFFFFFFFFFFFFFFF


def set_id(shingles: np.ndarray, shared: np.ndarray) -> int:
    """One identifier for equal sets.

    Its leading bits are the share of the set that no other document has, so the smallest
    identifier of a group of near copies is the text that they have in common.
    """
    own = int(63 * np.count_nonzero(~shared) / max(1, len(shared)))
    return (own << 57) | (content_hash(shingles) >> 7)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles over 1024 cells.

    Every cell in which two sketches differ holds at least one shingle that only one of
    the sets has, so their distance never exceeds the size of the symmetric difference.
    """
    bits = np.bincount((shingles >> np.uint64(7)) & np.uint64(1023), minlength=1024) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _summaries(lengths: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, sketches = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            ids.append(set_id(shingles, lengths.value.count(shingles) > lengths.value.by_chance))
            sizes.append(len(shingles))
            sketches.append(sketch(shingles))
        flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.record_batch(
            {
                "id": batch.column(0),
                "version": batch.column(2),
                "set_id": pa.array(ids, pa.int64()),
                "size": pa.array(sizes, pa.int64()),
                "sketch": pa.ListArray.from_arrays(
                    np.arange(0, len(flat) + 1, SKETCH_WORDS, dtype=np.int32), flat
                ),
            }
        )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the shingles of a task's documents; equal sets count once."""
    counters = np.zeros(COUNTERS, np.uint32)
    done: set[int] = set()
    for batch in batches:
        for shingles in shingle_sets(batch.column(0)):
            content = content_hash(shingles)
            if content not in done:
                done.add(content)
                np.add.at(counters, counter_of(shingles), 1)
        done = done if len(done) < 200_000 else set()
    yield from _packed(enumerate(counters.reshape(SLICES, -1)))


def _packed(slices: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row for each slice that isn't all zero; its high bytes, mostly zero, lie together."""
    for k, counters in slices:
        if counters.any():
            planes = np.ascontiguousarray(counters.view(np.uint8).reshape(-1, 4).T)
            yield pa.record_batch({"slice": [k], "counters": [pa.compress(planes, "zstd", asbytes=True)]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the slices that a task receives, one row after another."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counters = _unpacked(packed.as_buffer())
            totals[k] = totals[k] + counters if k in totals else counters
    yield from _packed(totals.items())


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    size = COUNTERS // SLICES
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view(np.uint32)[:, 0]


def list_lengths(documents: DataFrame) -> ListLengths:
    """Count every shingle of every text, in counters of a fixed number."""
    schema = "slice long, counters binary"
    added = documents.select("text").mapInArrow(_counted, schema).repartition("slice").mapInArrow(_added, schema)
    counters = np.zeros((SLICES, COUNTERS // SLICES), np.uint32)
    for row in added.toArrow().to_pylist():
        counters[row["slice"]] = _unpacked(pa.py_buffer(row["counters"]))
    return ListLengths(counters.reshape(-1))


def _places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each shingle in the filter, and its bit there."""
    bits = shingles.view(np.uint64)
    slots = (bits >> np.uint64(64 - _SHARD_BITS - _SLOT_BITS)) & np.uint64((1 << _SLOT_BITS) - 1)
    return (bits >> np.uint64(64 - _SHARD_BITS)).astype(np.int64), slots.astype(np.int64)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards of the filter whose shingles a task receives. A task may receive all of them."""
    marked: dict[int, np.ndarray] = {}
    for batch in batches:
        shards, slots = _places(batch.column(0).to_numpy())
        for shard in np.unique(shards).tolist():
            own = slots[shards == shard]
            bits = marked.setdefault(shard, np.zeros((1 << _SLOT_BITS) // 8, np.uint8))
            np.bitwise_or.at(bits, own >> 3, np.left_shift(1, own & 7).astype(np.uint8))
    for shard, bits in marked.items():
        yield pa.record_batch({"shard": pa.array([shard], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})


def list_filter(lists: DataFrame) -> np.ndarray:
    """A bit for every shingle in `lists`, by shard."""
    shard = F.shiftrightunsigned("shingle", 64 - _SHARD_BITS)
    shards = lists.select("shingle").repartition(shard).mapInArrow(_marked, "shard long, bits binary")
    bits = np.zeros((1 << _SHARD_BITS, (1 << _SLOT_BITS) // 8), np.uint8)
    for row in shards.toArrow().to_pylist():
        bits[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _short_lists(
    lengths: Broadcast, wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Entries of each set in the inverted lists of its rarest n - T + 1 shingles.

    With a filter, only entries of lists that it knows are returned.

    `largest` is the largest set that can still link with this one if the entry's shingle
    is the first, in order of rarity, that they share.
    """
    done: set[int] = set()
    for batch in batches:
        lists, owners, sizes, largest = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            counts = lengths.value.count(shingles)
            own = set_id(shingles, counts > lengths.value.by_chance)
            if not len(shingles) or own in done:
                continue
            done.add(own)
            needed = -(-THRESHOLD_PERCENT * len(shingles) // 100)
            short = np.argsort(counts, kind="stable")[: len(shingles) - needed + 1]
            left = len(shingles) - np.arange(len(short))
            if wanted is not None:
                shards, slots = _places(shingles[short])
                known = (wanted.value[shards, slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                short, left = short[known], left[known]
            lists.append(shingles.view(np.int64)[short])
            owners.append(np.full(len(short), own))
            sizes.append(np.full(len(short), len(shingles)))
            largest.append(((100 + THRESHOLD_PERCENT) * left - THRESHOLD_PERCENT * len(shingles)) // THRESHOLD_PERCENT)
        done = done if len(done) < 200_000 else set()
        yield pa.record_batch(
            {
                "shingle": np.concatenate([*lists, np.zeros(0, np.int64)]),
                "set_id": np.concatenate([*owners, np.zeros(0, np.int64)]),
                "size": np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int32),
                "largest": np.concatenate([*largest, np.zeros(0, np.int64)]).astype(np.int32),
            }
        )


def _within_reach(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs whose sizes or sketches prove that they can't reach the threshold."""
    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    apart = sum(
        (F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS)),
        F.lit(0),
    )
    both = F.col("size_a") + F.col("size_b")
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("apart", apart)
        .where(F.greatest("size_a", "size_b") * THRESHOLD_PERCENT <= F.least("size_a", "size_b") * 100)
        .where(F.col("apart") * (100 + THRESHOLD_PERCENT) <= both * (100 - THRESHOLD_PERCENT))
        .select("a", "b", "apart")
    )


@F.arrow_udf(BooleanType())
def _linked(first: pa.Array, second: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(shingle_sets(first), shingle_sets(second), strict=True):
        at = np.minimum(np.searchsorted(a, b), len(a) - 1)
        shared = int(np.count_nonzero(a[at] == b))
        found.append(100 * shared >= THRESHOLD_PERCENT * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose texts really link."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    owners = stored(sets.join(wanted, "set_id").select("set_id", "owner.*"), "owners")
    texts = stored(joined(documents, owners, ["id", "version"]).select("set_id", "text"), "texts")
    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return stored(
        pairs.select("a", "b").join(first, "a").join(second, "b")
        .where(_linked("text_a", "text_b")).select("a", "b"),
        "links",
    )


def _pairs_of_two(ends: DataFrame) -> DataFrame:
    """Lists of two entries are pairs already; keep those that `_across` would form."""
    return (
        ends.where("x.size <= y.largest and y.size <= x.largest")
        .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )


def _across(entries: DataFrame) -> DataFrame:
    """Pairs of sets in different components whose first common shingle can be this list's.

    Components are compared first, by the sizes that occur in them, so that pairs within a
    component are never formed.
    """
    parts = entries.groupBy("shingle", "component").agg(F.min("size").alias("size"), F.max("largest").alias("largest"))

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("shingle", *(F.col(x).alias(f"{x}_{name}") for x in table.columns if x != "shingle"))

    def fits(x: str, y: str) -> str:
        return f"size_{x} <= largest_{y} and size_{y} <= largest_{x}"

    pairs = side(parts, "x").join(side(parts, "y"), "shingle").where("component_x < component_y and " + fits("x", "y"))
    pairs = pairs.join(side(entries, "a").withColumnRenamed("component_a", "component_x"), ["shingle", "component_x"]).where(fits("a", "y"))
    pairs = pairs.join(side(entries, "b").withColumnRenamed("component_b", "component_y"), ["shingle", "component_y"]).where(fits("a", "b"))
    return pairs.select(F.greatest("set_id_a", "set_id_b").alias("a"), F.least("set_id_a", "set_id_b").alias("b")).distinct()


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are near copies of each other, directly or through others.

    Returns one row per input row: the id column, `n_shingles` (size of its set) and
    `component_id`, the smallest id it is linked with, itself included. A null, empty or
    blank text has no shingles and is linked with nothing. Rows that repeat an id keep
    their own rows. A null id only takes part where an equal set has an id. Other columns
    are not read. Ids must be whole numbers.
    """
    spark: SparkSession = documents.sparkSession
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("version"),
    )
    lengths = spark.sparkContext.broadcast(list_lengths(rows))
    summaries = stored(
        rows.mapInArrow(partial(_summaries, lengths), "id long, version long, set_id long, size long, sketch array<long>"),
        "sets",
    )
    sets = stored(
        summaries.where("size > 0").groupBy("set_id")
        .agg(
            F.min(F.when(F.col("id").isNotNull(), F.struct("id", "version"))).alias("owner"),
            F.min("id").alias("smallest"),
            F.first("size").alias("size"),
            F.first("sketch").alias("sketch"),
        ),
        "distinct",
    )

    def entries(wanted: Broadcast | None) -> DataFrame:
        schema = "shingle long, set_id long, size int, largest int"
        return rows.mapInArrow(partial(_short_lists, lengths, wanted), schema)

    lists = stored(
        entries(None).groupBy("shingle")
        .agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
        .where("least < most").select("shingle", "least"),
        "repeated",
    )
    wanted = spark.sparkContext.broadcast(list_filter(lists))
    merged = stored(entries(wanted).join(lists, "shingle").select("shingle", "set_id", "size", "largest", "least"), "lists")

    to_least = merged.where("set_id <> least").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    closest = (
        _within_reach(to_least.distinct(), sets)
        .groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    )
    links = _verified(stored(closest, "closest"), sets, rows)
    groups = stored(components(links), "groups")

    grouped = (
        merged.drop("least").distinct()
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    entry = F.struct("component", "set_id", "size", "largest")
    ends = stored(
        grouped.groupBy("shingle").agg(F.count("*").alias("entries"), F.min(entry).alias("x"), F.max(entry).alias("y"))
        .where("x.component < y.component"),
        "ends",
    )
    longer = stored(grouped.join(ends.where("entries > 2").select("shingle"), "shingle"), "open")
    across = _pairs_of_two(ends.where("entries = 2")).union(_across(longer)).distinct()
    more = _verified(stored(_within_reach(across, sets), "across"), sets, rows)
    labels = groups if more.isEmpty() else components(links.union(more))

    owned = labels.withColumnRenamed("node", "set_id").join(sets, "set_id")
    smallest = owned.groupBy("component").agg(F.min("smallest").alias("reached"))
    named = owned.join(smallest, "component").select("set_id", "reached")
    result = (
        summaries.where("size > 0")
        .join(sets.select("set_id", "smallest"), "set_id")
        .join(named, "set_id", "left")
        .select("id", F.col("size").alias("n_shingles"), F.coalesce("reached", "smallest").alias("component_id"))
        .union(summaries.where("size = 0").select("id", "size", "id"))
    )
    return result.withColumnRenamed("id", id_column)
