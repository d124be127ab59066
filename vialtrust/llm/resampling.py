"""Draws documents so that their words resemble those of a target collection.

Every run of words falls into one of a fixed number of hashed buckets. A bucket's gain is
the logarithm of how much more often the target uses it than the documents do, and a
document weighs the sum of its gains. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, each in proportion to its importance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vialtrust.llm.byte_words import utf8, word_table
from vialtrust.operators.keys import dense_key

_WORDS = word_table(digits=True)
#: So many distinct features are counted in a dictionary before they go into the buckets.
_DISTINCT = 500_000
_WEIGHED = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])


def features(words: list[bytes], longest: int) -> Iterator[int]:
    """The crc32 of every run of 1 to `longest` words joined by a blank.

    A run's checksum is the seed of the run that is one word longer.
    """
    runs = list(map(crc32, words))
    yield from runs
    for length in range(2, longest + 1):
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[length - 1 :], strict=False)]
        yield from runs


def bucket_counts(rows: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only one count for each bucket
    leaves a task or reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros(buckets, np.int64), Counter()

        def settle() -> None:
            places = np.fromiter(seen.keys(), np.int64, len(seen)) % buckets
            np.add.at(sums, places, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(features(text.translate(_WORDS).split(), longest))
                if len(seen) > _DISTINCT:
                    settle()
        settle()
        used = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    counted = rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(own: np.ndarray, wanted: np.ndarray) -> list[int]:
    """A bucket's gain in thousandths, from its counts in the documents and in the target.
    One is added to every count, so that no bucket is impossible."""
    size, own_total, wanted_total = len(own), int(own.sum()), int(wanted.sum())
    return [
        math.floor(1000 * math.log((t + 1) * (own_total + size) / ((s + 1) * (wanted_total + size))))
        for s, t in zip(own.tolist(), wanted.tolist(), strict=True)
    ]


def _weighed(text: Column, gain: list[int], longest: int) -> Column:
    """Words, features and weight of a text."""

    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = [], [], []
        for body in utf8(texts):
            words = body.translate(_WORDS).split()
            found = [gain[feature % len(gain)] for feature in features(words, longest)]
            n_words.append(len(words))
            n_features.append(len(found))
            weights.append(sum(found))
        columns = [pa.array(column, pa.int64()) for column in (n_words, n_features, weights)]
        return pa.StructArray.from_arrays(columns, _WEIGHED.names)

    return F.arrow_udf(weigh, _WEIGHED)(text)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int,
    *,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw `percent` of the documents with `least_words` words or more.

    Both tables have a column `text`, `documents` also `doc_id`; other columns are ignored.
    Returns doc_id, n_features, weight, score (weight and noise) and rank for every row.
    The highest score has rank 1, ties go to the smaller id, and documents that aren't
    drawn have no rank. Null and empty texts have no words and weigh 0. Rows without an id
    share one noise and come last among ties; rows with the same id and text get
    neighbouring ranks. Empty tables are allowed: without a target, rare words gain.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = documents.select("doc_id", _weighed(F.col("text"), gain, longest).alias("found"))
    scored = weighed.select(
        "doc_id",
        "found.n_features",
        "found.weight",
        (F.col("found.weight") + _noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("found.n_words") >= least_words).alias("eligible"),
    )
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = dense_key(scored, order, "place")
    drawn = placed.where("eligible").count() * percent // 100
    return placed.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
