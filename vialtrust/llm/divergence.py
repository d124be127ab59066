"""Compares how the sources of a language use its words.

A first pass counts in how many documents each word occurs and keeps the frequent ones.
They are dealt into shards, each with a minimal perfect hash, and a second pass counts
them in one dense array for each source. Shares of words are whole billionths and all sums
are whole numbers, so the result doesn't depend on how the work is divided.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.llm.byte_words import utf8, word_table
from vialtrust.llm.perfect_hash import KEY_BYTES, PerfectHash, build, key_hashes, stored_keys
from vialtrust.llm.storage import stored

_WORDS = word_table(digits=False)
#: Expected number of words in a shard.
SHARD_TERMS = 8192
#: Shards that are sent to all tasks at once, about 40 MB. More words need further passes.
SHARDS_AT_ONCE = 128
#: A task passes its counts on when it holds so many different words.
_HELD = 500_000
#: Shares are whole numbers of this part.
_PARTS = 1_000_000_000


def _terms(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each word of a language occurs."""

    def rows(lang: str, seen: Counter) -> pa.RecordBatch:
        terms = pa.array(list(seen.keys()), pa.binary()).cast(pa.string())
        names = ["lang", "term", "n"]
        return pa.record_batch([pa.array([lang] * len(seen), pa.string()), terms, pa.array(list(seen.values()), pa.int64())], names=names)

    seen: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            seen.setdefault(lang, Counter()).update(set(_terms(text)))
        if sum(map(len, seen.values())) > _HELD:
            yield from (rows(lang, counts) for lang, counts in seen.items())
            seen = {}
    yield from (rows(lang, counts) for lang, counts in seen.items())


def _hash_shard(group: pa.Table) -> pa.Table:
    """The perfect hash of one shard, and its words in the order of their slots."""
    terms = group.column("term").to_pylist()
    keys = stored_keys([term.encode() for term in terms])
    made = build(keys)
    place = {key: k for k, key in enumerate(keys.tolist())}
    return pa.table(
        {
            "lang": group.column("lang")[:1],
            "shard": group.column("shard")[:1],
            "jumps": pa.array([made.jumps.tobytes()], pa.binary()),
            "keys": pa.array([made.keys.tobytes()], pa.binary()),
            "terms": pa.array([[terms[place[key]] for key in made.keys.tolist()]], pa.list_(pa.string())),
        }
    )


def _count_terms(documents: DataFrame, hashes: dict[str, dict[int, PerfectHash]], shards: dict[str, int]) -> DataFrame:
    """Occurrences of the hashed words, as rows of the slots that a task found in a shard.

    Each task sorts its documents by source, so it fills the slots of one source at a time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        seen: Counter = Counter()

        def settle(lang: str) -> None:
            if not seen:
                return
            keys = stored_keys(list(seen.keys()))
            times = np.fromiter(seen.values(), np.int64, len(seen))
            seen.clear()
            found = key_hashes(keys)
            homes = (mix_shard(found) % np.uint64(shards[lang])).astype(np.int64)
            order = np.argsort(homes, kind="stable")
            used, starts = np.unique(homes[order], return_index=True)
            for shard, members in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
                if shard in shared.value[lang]:
                    table = shared.value[lang][shard]
                    slots = table.find(keys[members], found[members])
                    dense = own.setdefault(shard, np.zeros(len(table.keys), np.int64))
                    dense[slots[slots >= 0]] += times[members][slots >= 0]

        def rows(lang: str, source: str) -> Iterator[pa.RecordBatch]:
            for shard, dense in own.items():
                slots = np.flatnonzero(dense)
                if len(slots):
                    packed = [pa.array([x.tobytes()], pa.binary()) for x in (slots.astype(np.int32), dense[slots])]
                    yield pa.record_batch([pa.array([lang]), pa.array([source]), pa.array([shard], pa.int32()), *packed], names=names)
            own.clear()

        names, current = ["lang", "source", "shard", "slots", "counts"], None
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                if (lang, source) != current:
                    if current:
                        settle(current[0])
                        yield from rows(*current)
                    current = (lang, source)
                seen.update(_terms(text))
                if len(seen) > _HELD:
                    settle(lang)
        if current:
            settle(current[0])
            yield from rows(*current)

    wanted = documents.where(F.col("lang").isin(list(hashes))).sortWithinPartitions("lang", "source")
    return wanted.mapInArrow(count, "lang string, source string, shard int, slots binary, counts binary")


def mix_shard(hashes: np.ndarray) -> np.ndarray:
    """Bits that choose a word's shard, apart from those that choose its bucket there."""
    return hashes >> np.uint64(40)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the counts of all tasks for one source and shard after the other."""
    names = ["lang", "source", "shard", "counts", "total"]
    current, size, dense = None, 0, np.zeros(0, np.int64)

    def row() -> pa.RecordBatch:
        lang, source, shard = current
        values = [[lang], [source], pa.array([shard], pa.int32()), pa.array([dense.tobytes()], pa.binary()), [int(dense.sum())]]
        return pa.record_batch([v if isinstance(v, pa.Array) else pa.array(v) for v in values], names=names)

    for batch in batches:
        for lang, source, shard, size, slots, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (lang, source, shard) != current:
                if current:
                    yield row()
                current, dense = (lang, source, shard), np.zeros(size, np.int64)
            dense[np.frombuffer(slots, np.int32)] += np.frombuffer(counts, np.int64)
    if current:
        yield row()


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(_PARTS * part / whole) for 0 <= part <= whole < 9e15, three digits at a time."""
    result, rest = part // whole, part % whole
    for _ in range(3):
        result, rest = result * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return result


def _compare(counts: pa.Table, words: pa.Table, ranks: int) -> pa.Table:
    """What one shard adds to the distance of each pair of sources, and its leading words."""
    lang, n_terms = counts.column("lang")[0].as_py(), counts.column("n_terms")[0].as_py()
    order = np.argsort(np.array(counts.column("source").to_pylist(), object), kind="stable")
    sources = [counts.column("source")[int(k)].as_py() for k in order]
    found = np.stack([np.frombuffer(counts.column("counts")[int(k)].as_py(), np.int64) for k in order])
    totals = counts.column("group_total").to_numpy()[order]
    shares = 1 + share(found + 2, (totals + 2 * n_terms)[:, None]) if n_terms else found
    rows = []
    for k, own in enumerate(shares):
        gaps = (own - shares) ** 2 // np.maximum(own + shares, 1)
        rows += [("pair", sources[k], sources[j], int(v)) for j, v in enumerate(gaps.sum(axis=1)) if j != k]
    if n_terms:
        terms = words.column("terms")[0].as_py()
        common = 1 + share(found.sum(axis=0) + 2, totals.sum() + 2 * n_terms)
        for k, own in enumerate(shares):
            values = (own - common) ** 2 // (own + common)
            ahead = np.flatnonzero((found[k] > 0) & (own > common))
            if len(ahead) > ranks:
                least = np.partition(values[ahead], -ranks)[-ranks]
                ahead = ahead[values[ahead] >= least]
            best = sorted(ahead.tolist(), key=lambda t: (-values[t], terms[t].encode()))[:ranks]
            rows += [("term", sources[k], terms[t], int(values[t])) for t in best]
    part, source, item, value = zip(*rows, strict=True) if rows else ((), (), (), ())
    columns = [pa.array([lang] * len(rows), pa.string()), *(pa.array(c, pa.string()) for c in (source, part, item)), pa.array(value, pa.int64())]
    return pa.table(columns, names=["lang", "source", "part", "item", "value"])


def source_divergence(documents: DataFrame, *, least_documents: int = 10, ranks: int = 10) -> DataFrame:
    """How far each source is from the others of its language, and which words set it apart.

    `documents` has text, lang and source (null counts as empty); other columns are
    ignored. Words are runs of letters, with A-Z lower-cased; those in at least
    `least_documents` documents of a language are compared. With `n` of its `N` counted
    words, a source gives a word the share 1 + floor(1e9 * (n + 2) / (N + 2 * words)).
    Two shares p and q differ by floor((p - q)^2 / (p + q)).

    Returns lang, source, part, item, value and rank. Part `pair` has the summed difference
    to every other source of the language, 0 where no word is compared. Part `term` has
    the `ranks` words that the source favours most over its whole language. Ranks count
    from 1 by falling value, then item. An empty table gives an empty result. Pairs grow
    with the square of a language's sources, so sources should be collections, not pages.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    occurrences = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    frequent = occurrences.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
    kept = stored(frequent.select("lang", "term"), "frequent-terms")
    sizes = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}
    shards = {lang: -(-count // SHARD_TERMS) for lang, count in sizes.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            found = mix_shard(key_hashes(stored_keys(utf8(batch.column(1)))))
            homes = found % np.array([shards[lang] for lang in langs], np.uint64)
            yield pa.record_batch([*batch.columns, pa.array(homes.astype(np.int32))], names=["lang", "term", "shard"])

    dealt = kept.mapInArrow(deal, "lang string, term string, shard int")
    hashed = dealt.groupBy("lang", "shard").applyInArrow(_hash_shard, "lang string, shard int, jumps binary, keys binary, terms array<string>")
    index = stored(hashed, "term-hashes")

    place = F.struct("lang", "shard")
    places = sorted((row["lang"].encode(), row["shard"]) for row in index.select("lang", "shard").collect())
    passes = []
    for start in range(0, len(places), SHARDS_AT_ONCE):
        part = places[start : start + SHARDS_AT_ONCE]
        first, last = (F.struct(F.lit(lang.decode()).alias("lang"), F.lit(shard).alias("shard")) for lang, shard in (part[0], part[-1]))
        hashes: dict[str, dict[int, PerfectHash]] = {}
        for row in index.where(place.between(first, last)).select("lang", "shard", "jumps", "keys").collect():
            made = PerfectHash(np.frombuffer(row["jumps"], np.int32), np.frombuffer(row["keys"], f"S{KEY_BYTES}"))
            hashes.setdefault(row["lang"], {})[row["shard"]] = made
        passes.append(stored(_count_terms(texts, hashes, shards), "term-counts"))

    # Every source has a row in every shard of its language, also where it has no word.
    slots = index.select("lang", "shard", F.size("terms").alias("size"))
    groups = stored(texts.select("lang", "source").distinct(), "sources")
    nothing = F.lit(b"")
    counted = groups.join(slots, "lang", "left").select(
        "lang", "source", F.coalesce("shard", F.lit(0)).alias("shard"), F.coalesce("size", F.lit(0)).alias("size"), nothing.alias("slots"), nothing.alias("counts")
    )
    for part in passes:
        counted = counted.unionByName(part.join(slots, ["lang", "shard"]))
    keys = ["lang", "source", "shard"]
    in_order = counted.select(*keys, "size", "slots", "counts").repartition(*keys).sortWithinPartitions(*keys)
    summed = stored(in_order.mapInArrow(_add_up, "lang string, source string, shard int, counts binary, total long"), "source-counts")
    totals = summed.groupBy("lang", "source").agg(F.sum("total").alias("group_total"))
    terms_of = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    complete = summed.join(totals, ["lang", "source"]).join(terms_of, "lang", "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0)))

    compared = complete.groupBy("lang", "shard").cogroup(index.select("lang", "shard", "terms").groupBy("lang", "shard")).applyInArrow(
        lambda counts, words: _compare(counts, words, ranks), "lang string, source string, part string, item string, value long"
    )
    values = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = values.withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= ranks))
