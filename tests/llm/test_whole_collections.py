"""Operators that look at a whole collection, compared with plain Python versions of their
rules. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vialtrust.llm import divergence
from vialtrust.llm.divergence import share, source_divergence
from vialtrust.llm.perfect_hash import build, key_hashes, stored_keys
from vialtrust.llm.repeated_lines import drop_repeated_lines
from vialtrust.llm.resampling import features, resample

SCHEMA = "doc_id long, text string, lang string, source string, key string, rank int, n int"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, *[None] * (4 - len(row)), "k", 1, 2) for row in rows], SCHEMA)


def lower_ascii(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text)


# ---- repeated lines -----------------------------------------------------------------------


def without_repeated_lines(rows, least_chars=20, least_documents=3):
    def key(line):
        trimmed = lower_ascii(line.strip(" \t\n\x0b\x0c\r"))
        return trimmed if len(trimmed) >= least_chars else None

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders[key(line)]
            if key(line) is None or len(ids) < least_documents or doc_id == max(ids, key=lambda i: (i is not None, i or 0)):
                kept.append(line)
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def test_lines_stay_in_the_last_document_that_holds_them(spark):
    banner, notice = "Subscribe to our newsletter", "Ärger mit Öl: ÜBERALL gleiche Zeilen"
    rows = [(1, banner + "\nown words of the first text"), (2, f"  {banner.upper()}\t\n\nshort\nshort"), (3, f"{banner}\n{banner}\nend"), (4, banner[:-1])]
    rows += [(k, f"{notice}\nÄ{k}\nonly here {k} and nowhere else\n") for k in range(5, 12)]
    rows += [(12, notice.lower()), (13, notice.replace("Ä", "ä"))]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, " "), (None, banner), (None, notice + "\n" + banner)]
    rows += [(30, f"{notice}\nrepeated row")] * 3
    rows += [(40, "\n".join(f"line {k % 700} of a very long text" for k in range(5000)))]
    rows += [(41, "\n".join(f"line {k} of a very long text" for k in range(300, 900))), (42, "line 650 of a very long text\nlast")]
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table(spark, rows)).collect()]
    assert sorted(found, key=str) == without_repeated_lines(rows)


def test_random_lines_match_the_plain_version(spark):
    pick = random.Random(5)
    lines = [f"{'shared' if k < 40 else 'rare'} line number {k} of the test" for k in range(400)] + ["", "tiny"]
    rows = [(k, "\n".join(pick.choices(lines, k=pick.randrange(12)))) for k in range(300)]
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table(spark, rows).repartition(5)).collect()]
    assert sorted(found, key=str) == without_repeated_lines(rows)
    assert any(dropped for *_, dropped in found)


def test_no_documents_have_no_lines(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []


# ---- resampling ---------------------------------------------------------------------------


def resampled(rows, target, percent, longest=1, buckets=10_000, least_words=20, seed=2024):
    def runs(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text or ""))
        grams = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(gram.encode()) % buckets for gram in grams]

    own, wanted = Counter(), Counter()
    for _, text in rows:
        own.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    whole, goal = sum(own.values()), sum(wanted.values())

    def gain(bucket):
        return math.floor(1000 * math.log((wanted[bucket] + 1) * (whole + buckets) / ((own[bucket] + 1) * (goal + buckets))))

    scored = []
    for doc_id, text in rows:
        n_words, found = runs(text)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        weight = sum(map(gain, found))
        scored.append((doc_id, len(found), weight, weight + noise, n_words >= least_words))
    order = sorted((row for row in scored if row[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = order[: len(order) * percent // 100]
    ranks = {row[:4]: k + 1 for k, row in enumerate(drawn)}
    return sorted(((*row[:4], ranks.get(row[:4]) if row[4] else None) for row in scored), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_the_plain_version(spark, longest):
    pick = random.Random(longest)
    words = [f"wort{k}é" for k in range(60)] + ["Über", "a1b2", "x-y", "don't"]
    rows = [(k, " ".join(pick.choices(words[k % 30 :], k=pick.randrange(60)))) for k in range(200)]
    rows += [(500, None), (501, ""), (502, " ,;\n"), (None, "word " * 25), (503, "Long text. " * 30_000)]
    target = [" ".join(pick.choices(words[40:], k=30)) for _ in range(20)] + [None, ""]
    found = resample(table(spark, rows).repartition(4), table(spark, [(k, t) for k, t in enumerate(target)]), 10, longest=longest)
    assert sorted((tuple(r) for r in found.collect()), key=str) == resampled(rows, target, 10, longest)


def test_repeated_rows_are_ranked_one_after_the_other(spark):
    rows = [(1, "same words " * 20)] * 4
    found = resample(table(spark, rows), table(spark, []), 50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 1, 2] and len({r.score for r in found}) == 1
    assert resample(table(spark, []), table(spark, rows), 50).collect() == []


def test_longer_runs_have_the_checksum_of_the_joined_words():
    assert list(features([b"a", b"bc", b"d"], 3)) == [zlib.crc32(x) for x in (b"a", b"bc", b"d", b"a bc", b"bc d", b"a bc d")]


# ---- divergence of sources ----------------------------------------------------------------


def diverging(rows, least_documents=10, ranks=10):
    counts, seen = {}, {}
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower_ascii(text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        seen.setdefault(lang or "", Counter()).update(set(terms))
    result = []
    for lang, sources in counts.items():
        kept = [term for term, n in seen[lang].items() if n >= least_documents]

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        common = shares(sum(sources.values(), Counter()))
        for source, found in sources.items():
            own = shares(found)

            def gap(p, q):
                return (p - q) ** 2 // (p + q)

            pairs = [(sum(gap(own[t], theirs[t]) for t in kept), other) for other, theirs in ((o, shares(c)) for o, c in sources.items()) if other != source]
            terms = [(gap(own[t], common[t]), t) for t in kept if found[t] and own[t] > common[t]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, ranks)):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                result += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(values[:most])]
    return sorted(result)


def differing_sources():
    pick = random.Random(9)
    words = [f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)] + ["Été", "ÉTÉ", "x" * 40, "y" * 5000]
    rows = []
    for k in range(400):
        source = pick.randrange(5)
        text = ", ".join(pick.choices(words[source * 8 :], k=pick.randrange(40)))
        rows.append((k, text, pick.choice(["en", "de", None]), f"s{source}"))
    return rows + [(900, None, "en", "silent"), (901, "alone", "xx", "one"), (902, "alone", "xx", None), (903, None, None, None), (904, "word " * 90_000, "en", "s1")]


@pytest.mark.parametrize("small", [False, True])
def test_divergence_matches_the_plain_version(spark, monkeypatch, small):
    if small:  # many shards, and several passes over the texts
        monkeypatch.setattr(divergence, "SHARD_TERMS", 16)
        monkeypatch.setattr(divergence, "SHARDS_AT_ONCE", 4)
    rows = differing_sources()
    found = source_divergence(table(spark, rows).repartition(6)).collect()
    assert sorted(tuple(r) for r in found) == diverging(rows)


def test_no_documents_have_no_divergence(spark):
    assert source_divergence(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 3000])
def test_perfect_hash_gives_each_word_its_own_slot(size):
    words = [f"wort{k}".encode() * (1 + k % 9) for k in range(size)]
    keys, others = stored_keys(words), stored_keys([b"missing", b"wort", b"z" * 99])
    made = build(keys)
    assert sorted(made.find(keys, key_hashes(keys)).tolist()) == list(range(size))
    assert made.find(others, key_hashes(others)).tolist() == [-1] * 3


def test_shares_are_exact_for_very_large_counts():
    parts, wholes = [0, 1, 7, 8 * 10**15, 123_456_789_012_345], [1, 3, 7, 8 * 10**15 + 1, 987_654_321_098_765]
    assert share(np.array(parts), np.array(wholes)).tolist() == [10**9 * a // b for a, b in zip(parts, wholes, strict=True)]
