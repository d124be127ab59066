"""Document quality as a logistic regression over hashed word n-grams.

Features are single words and pairs of neighbours, hashed into a fixed number of weights.
Runs of punctuation count as words, and a word that follows itself gives one feature
common to all words, so symbols, shouting and stuttering are learned whatever the
vocabulary. Weights are trained with follow-the-regularised-leader updates on a bounded
sample of labelled texts, and every document is scored by a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vialtrust.llm.words import BETWEEN_BLANKS, LETTERS_AND_DIGITS, blocks, hashed, mix, spans

FEATURE_BITS = 18
#: Labelled texts that training looks at, at most.
TRAINING_ROWS = 12_000
EPOCHS = 3
LEARNING_RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 0.02, 0.5
_REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of rows, the feature numbers and the offsets of each row's own."""
    for _, body, ends in blocks(texts):
        letters = spans(body, ends, LETTERS_AND_DIGITS)
        symbols = spans(body, ends, BETWEEN_BLANKS & ~LETTERS_AND_DIGITS)
        starts, stops = (np.concatenate(pair) for pair in zip(letters, symbols, strict=True))
        order = np.argsort(starts, kind="stable")
        starts, found = starts[order], hashed(body, starts[order], stops[order])
        upper = (body[starts] >= 0x41) & (body[starts] <= 0x5A) & (body[stops[order] - 1] >= 0x41) & (body[stops[order] - 1] <= 0x5A)
        found = found + (upper & (stops[order] - starts > 1)).astype(np.uint64)
        pairs = mix(found[:-1] * np.uint64(3) + found[1:]) if len(found) else found
        pairs = np.where(found[:-1] == found[1:], _REPEATED, pairs)
        both = np.empty(2 * len(found), np.uint64)
        both[0::2] = found
        both[1::2] = np.r_[pairs, np.zeros(min(1, len(found)), np.uint64)]
        rows = np.searchsorted(starts, ends)
        if len(found):
            both[2 * rows[1:][rows[1:] > 0] - 1] = 0  # no pair runs over the end of a text
        yield (mix(both) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), 2 * rows


def probabilities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; an empty text gets that of the bias alone."""
    scores = [np.zeros(0)]
    for found, offsets in features(texts):
        sums = np.r_[0.0, np.cumsum(weights[found])]
        lengths = np.diff(offsets)
        scores.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(lengths, 1)))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores) + weights[-1], -35, 35)))


def train(examples: Iterator[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights (and last the bias) after one update per example."""
    size = (1 << FEATURE_BITS) + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    for found, label in examples:
        active, counts = np.unique(found, return_counts=True)
        active = np.r_[active, size - 1]
        values = np.r_[counts / np.sqrt(max(1, len(found))), 1.0]
        own = z[active]
        weight = np.where(
            np.abs(own) <= L1, 0.0, -(own - np.sign(own) * L1) / ((SMOOTHING + np.sqrt(n[active])) / LEARNING_RATE + L2)
        )
        score = 1 / (1 + np.exp(-np.clip(weight @ values, -35, 35)))
        gradient = (score - label) * values
        step = (np.sqrt(n[active] + gradient**2) - np.sqrt(n[active])) / LEARNING_RATE
        z[active] += gradient - step * weight
        n[active] += gradient**2
    seen = np.abs(z) > L1
    weights[seen] = -(z[seen] - np.sign(z[seen]) * L1) / ((SMOOTHING + np.sqrt(n[seen])) / LEARNING_RATE + L2)
    return weights


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = iter(batch.column(1).to_pylist())
        for found, offsets in features(batch.column(0)):
            for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
                examples.append((found[start:stop].astype(np.int32), next(labels)))
    order = [k for epoch in range(EPOCHS) for k in np.random.default_rng(epoch).permutation(len(examples))]
    yield pa.record_batch([[train(examples[k] for k in order).tobytes()]], names=["weights"])


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of at most TRAINING_ROWS labelled documents, chosen by a hash of the
    id. The ids are chosen before texts are read, so no other text leaves its place."""
    known = labels.select("doc_id", "quality").dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_quality(labelled: DataFrame, text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """Train on at most TRAINING_ROWS rows of `labelled`, in one task; returns the weights.

    Rows with a null text or label are left out. Without any row, all scores are 0.5.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    sample = rows.dropna().withColumn("place", F.xxhash64("text")).orderBy("place", "label").limit(TRAINING_ROWS)
    fitted = sample.select("text", "label").repartition(1).mapInArrow(_fit, "weights binary").first()
    return np.frombuffer(fitted["weights"]) if fitted else np.zeros((1 << FEATURE_BITS) + 1)


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Probability, from 0 to 1, that a text deserves label 1. Null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probabilities(texts, weights))

    return F.arrow_udf(score, DoubleType())(text)
