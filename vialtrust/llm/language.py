"""Language identification that sums over all ways to cut a word into pieces.

Each language is a table of probabilities for the pieces of a fixed public vocabulary. A
word's probability in a language is the sum over all its segmentations into pieces, found
with the forward algorithm for all distinct words of a batch at once. Training raises the
likelihood of labelled texts by expectation maximisation over the same lattice.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vialtrust.llm.words import blocks, byte_class, hashed, spans

#: Longest piece in bytes. Longer pieces of the vocabulary are made up of shorter ones.
PIECE_BYTES = 8
#: Longer words are scored in stretches of this many bytes, so that no sum underflows.
STRETCH_BYTES = 28
#: Training texts for each language, at most: the first by a hash of the text.
TRAINING_ROWS = 1_000
ROUNDS = 3
UNDETERMINED = "und"
_LETTERS = byte_class(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_CHUNK = 20_000


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 and rank on each line) that can occur within words."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    fits = {bytes([b]) for b in range(256)}
    for piece in pieces:
        core = piece.removeprefix(b" ")
        if len(piece) <= PIECE_BYTES and core and core == core.lower() and _LETTERS[list(core)].all():
            fits.add(piece)
    return sorted(fits)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted piece hashes, one row of probabilities for each, and the languages' names."""

    pieces: np.ndarray
    chances: np.ndarray
    languages: tuple[str, ...]


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of rows: their number, distinct words as rows of bytes with a blank in
    front, the lengths of these, and for every word of the texts its row and distinct word."""
    for _, body, ends in blocks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))):
        starts, stops = spans(body, ends, _LETTERS)
        owner = np.searchsorted(ends, starts, "right") - 1
        cuts = -(-(stops - starts) // STRETCH_BYTES)
        within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts, stops, owner = (np.repeat(x, cuts) for x in (starts, stops, owner))
        starts = starts + within * STRETCH_BYTES
        stops = np.minimum(stops, starts + STRETCH_BYTES)
        _, first, same = np.unique(hashed(body, starts, stops), return_index=True, return_inverse=True)
        lengths = (stops - starts)[first]
        padded = np.r_[body, np.zeros(STRETCH_BYTES, np.uint8)]
        letters = np.zeros((len(first), STRETCH_BYTES + 1), np.uint8)
        letters[:, 0] = 0x20
        for k in range(STRETCH_BYTES):
            letters[:, k + 1] = np.where(k < lengths, padded[starts[first] + k], 0)
        yield len(ends) - 1, letters, lengths + 1, owner, same


def _lattice(letters: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Number of the piece that ends before byte e and is k + 1 bytes long: [e, k, word]."""
    count, width = letters.shape
    body = letters.reshape(-1)
    starts = np.arange(count) * width
    found = np.full((width + 1, PIECE_BYTES, count), len(pieces), np.int32)
    for end in range(1, width + 1):
        for k in range(min(PIECE_BYTES, end)):
            keys = _keys(body, starts + end - k - 1, k + 1)
            at = np.minimum(np.searchsorted(pieces, keys), len(pieces) - 1)
            found[end, k] = np.where(pieces[at] == keys, at, len(pieces))
    return found


def _keys(body: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A piece of up to eight bytes as one integer; no piece holds the byte 0 but alone."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(length):
        key = (key << np.uint64(8)) | body[starts + k]
    return key


def _forward(lattice: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of each word's first e bytes in each language: [e, word, language]."""
    reached = np.zeros((len(lattice), lattice.shape[2], chances.shape[1]))
    reached[0] = 1
    for end in range(1, len(lattice)):
        for k in range(min(PIECE_BYTES, end)):
            reached[end] += reached[end - k - 1] * chances[lattice[end, k]]
    return reached


def _chunks(letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of similar length together, each chunk as wide as its longest word."""
    order = np.argsort(lengths, kind="stable")
    for first in range(0, len(order), _CHUNK):
        rows = order[first : first + _CHUNK]
        yield rows, np.ascontiguousarray(letters[rows, : lengths[rows[-1]]])


def likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-probability of every text in each language, given its number of words."""
    totals = [np.zeros((0, len(model.languages)))]
    for size, letters, lengths, owner, same in _distinct_words(texts):
        logs = np.zeros((len(letters), len(model.languages)))
        for rows, part in _chunks(letters, lengths):
            reached = _forward(_lattice(part, model.pieces), model.chances)
            logs[rows] = np.log(reached[lengths[rows], np.arange(len(rows))])
        totals.append(
            np.stack([np.bincount(owner, logs[same, k], size) for k in range(len(model.languages))], axis=1)
        )
    return np.concatenate(totals)


def _expected(lattice: np.ndarray, lengths: np.ndarray, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of the words."""
    reached = _forward(lattice, chances)[:, :, 0]
    words = np.arange(lattice.shape[2])
    whole = reached[lengths, words]
    rest = np.zeros_like(reached)
    rest[lengths, words] = 1
    used = np.zeros(len(chances))
    for end in range(len(lattice) - 1, 0, -1):
        for k in range(min(PIECE_BYTES, end)):
            onward = chances[lattice[end, k], 0] * rest[end]
            rest[end - k - 1] += onward
            used += np.bincount(lattice[end, k], weights * reached[end - k - 1] * onward / whole, len(chances))
    return used


def train(texts: pa.Array, pieces: np.ndarray) -> np.ndarray:
    """Probabilities of the pieces in one language."""
    parts = []
    for _, letters, lengths, _, same in _distinct_words(texts):
        weights = np.bincount(same, minlength=len(letters)).astype(float)
        parts += [(_lattice(part, pieces), lengths[rows], weights[rows]) for rows, part in _chunks(letters, lengths)]
    chances = np.full((len(pieces) + 1, 1), 1 / len(pieces))
    chances[-1] = 0
    for _ in range(ROUNDS):
        used = sum((_expected(lattice, lengths, weights, chances) for lattice, lengths, weights in parts), np.zeros(len(chances)))
        used = used[:-1] + 0.05
        chances[:-1, 0] = used / used.sum()
    return chances[:, 0]


def fit_languages(labelled: DataFrame, pieces: list[bytes], text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn piece probabilities from up to TRAINING_ROWS texts of each language.

    Rows with a null text or language are left out. Each language is one group of bounded
    size. Without any row, the model knows no language and every text is UNDETERMINED.
    """
    keys = np.sort([int.from_bytes(piece) for piece in pieces]).astype(np.uint64)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    sample = rows.withColumn("place", place).where(F.col("place") <= TRAINING_ROWS)

    def fit(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        return pa.table({"lang": group.column("lang")[:1], "chances": [train(texts, keys).tobytes()]})

    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, chances binary").orderBy("lang").collect()
    if not fitted:
        return LanguageModel(keys, np.zeros((len(keys), 0)), ())
    chances = np.stack([np.frombuffer(row["chances"]) for row in fitted], axis=1)
    return LanguageModel(keys, chances, tuple(row["lang"] for row in fitted))


def language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a text and its posterior probability: (lang, score).

    A null text, or one without any letter, gives UNDETERMINED and score 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        logs = likelihoods(texts, model)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(share)], ["lang", "score"])

    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    found = F.arrow_udf(predict, kind)(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(nothing)
