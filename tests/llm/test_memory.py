"""Memory of the word functions that run inside tasks. All values are made up for the test."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from vialtrust.llm import jaccard
from vialtrust.llm.words import BETWEEN_BLANKS, PIECE_BYTES, words


def most_megabytes(work: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_little_more_than_the_text():
    body = np.frombuffer(b"some words of a text " * 200_000, np.uint8)
    ends = np.array([0, len(body)])
    assert most_megabytes(lambda: words(body, ends, BETWEEN_BLANKS)) < 12 * len(body) / 1e6


def test_a_word_has_the_same_hash_wherever_it_stands():
    long = b"x" * (PIECE_BYTES + 5)
    texts = [b"One two", long, b"", b"two " + long + b" one", b"one " * PIECE_BYTES]
    found = words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), BETWEEN_BLANKS)
    rows = [found.hashes[a:b].tolist() for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
    one, two = rows[0]
    assert rows[1:] == [rows[1], [], [two, *rows[1], one], [one] * PIECE_BYTES]
    assert len({one, two, *rows[1]}) == 3


def test_a_task_that_marks_the_whole_filter_holds_it_packed():
    shingles = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 20_000)
    batch = pa.record_batch({"shingle": shingles})
    assert most_megabytes(lambda: list(jaccard._marked(iter([batch])))) < 100
