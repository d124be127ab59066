"""List lengths, the filter of lists, and groups of near copies. All texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from vialtrust.llm import jaccard
from vialtrust.llm.jaccard import ListLengths, counter_of, list_filter, list_lengths, shingle_sets, similar_documents


def prose(pick: random.Random, length: int) -> list[str]:
    return [f"w{x}" for x in pick.choices(range(5000), k=length)]


def table(spark, texts):
    """Documents with an extra column whose name the join uses itself."""
    return spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, set_id int")


def plain_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    links = [
        (a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
        if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def mixed_texts():
    """Shared passages in unlike texts, chains of edits, near copies, and odd rows."""
    pick = random.Random(11)
    passages = [prose(pick, 45) for _ in range(4)]
    texts = []
    for k in range(120):
        own = prose(pick, pick.randrange(5, 70))
        at = pick.randrange(len(own))
        texts.append(" ".join(own[:at] + passages[k % 4] + own[at:]))
    for length in (8, 30, 200):
        chain = prose(pick, length)
        for _ in range(12):
            chain = list(chain)
            chain[pick.randrange(length)] = f"edit{pick.randrange(10**6)}"
            texts.append(" ".join(chain))
    texts += [None, "", " \n", "one two", "ONE two", " ".join(passages[0]), " ".join(prose(pick, 30_000))]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("by_chance", [None, 10**9])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, by_chance):
    """Also where the counters tell nothing apart, as in a corpus far beyond their number."""
    if by_chance:
        crowded = ListLengths(np.full(jaccard.COUNTERS, by_chance, np.uint32))
        monkeypatch.setattr(jaccard, "list_lengths", lambda documents: crowded)
        everything = np.full((1 << jaccard._SHARD_BITS, (1 << jaccard._SLOT_BITS) // 8), 255, np.uint8)
        monkeypatch.setattr(jaccard, "list_filter", lambda lists: everything)
    texts = mixed_texts()
    found = similar_documents(table(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)


def test_no_documents_have_no_groups(spark):
    assert similar_documents(table(spark, [])).collect() == []


def test_lengths_add_up_over_all_tasks(spark):
    texts = [" ".join(prose(random.Random(k % 50), 80)) + f" end{k}" for k in range(200)]
    lengths = list_lengths(table(spark, texts).repartition(7))
    expected = np.zeros(jaccard.COUNTERS, np.int64)
    for shingles in shingle_sets(pa.array(texts)):
        np.add.at(expected, counter_of(shingles), 1)
    assert np.array_equal(lengths.counters, expected) and lengths.counters.max() >= 4


def test_filter_knows_every_list_and_few_others(spark):
    shingles = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 4000)
    bits = list_filter(spark.createDataFrame([(int(x),) for x in shingles[:2000]], "shingle long").repartition(6))
    shards, slots = jaccard._places(shingles)
    known = (bits[shards, slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
    assert known[:2000].all() and known[2000:].sum() < 5
