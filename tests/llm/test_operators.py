"""Corpus operators on small tables. All texts, pages and chat turns are made up for the test."""

import os
import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vialtrust.llm import mixing
from vialtrust.llm.chat import conversation_digests, format_conversations, read_turns
from vialtrust.llm.decontamination import build_index, contamination, proximity_matches
from vialtrust.llm.fingerprints import fingerprints, likeness
from vialtrust.llm.jaccard import similar_documents
from vialtrust.llm.language import UNDETERMINED, fit_languages, language, read_pieces
from vialtrust.llm.main_text import parse, text_within
from vialtrust.llm.mixing import mix_documents, rake
from vialtrust.llm.quality import fit_quality, quality_score
from vialtrust.llm.storage import shared_folder, stored
from vialtrust.llm.token_files import WordEncoder, read_token_files, write_token_files
from vialtrust.llm.url_rules import judge_urls

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "ze", "mi") for b in ("lan", "sor", "tep", "vim", "dox", "gar", "hul")]


def prose(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=length)


def documents(spark, texts):
    """Documents with an extra column whose name an operator might use itself."""
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_agree_with_comparing_all_pairs(spark):
    texts = [None, "", "   ", "one two", "One  two", "one two three"]
    for group in range(6):
        base = prose(group, 60)
        for k in range(8):
            copy = list(base)
            copy[-1 - k :] = prose(100 * group + k, k + 1)
            texts.append(" ".join(copy))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_a_copy_without_id_leaves_the_links_of_the_others(spark):
    base = prose(1, 60)
    near = " ".join([*base[:-1], "other"])
    rows = [(1, near), (2, " ".join(base)), (None, " ".join(base)), (3, " ".join(prose(2, 60)))]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, None: 1, 3: 3}


def test_contamination_finds_whole_windows_only(spark):
    item, short = prose(1, 20), ["zebra", "crossing"]
    texts = [
        " ".join([*prose(2, 30), "before", *item[3:16], "after", *prose(3, 30)]),
        " ".join([*prose(2, 30), "before", *item[3:15], "after", *prose(3, 30)]),
        "A Zebra, crossing!",
        None,
        "",
        " ".join(item),
    ]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, None), (7, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(documents(spark, texts), benchmark).collect()}
    assert [found[k].n_hit for k in range(6)] == [13, 0, 2, 0, 0, 20]
    assert [found[k].item_ids for k in (0, 2, 3)] == [["10"], ["9"], []]
    assert [found[k].contaminated for k in range(6)] == [True, False, True, False, False, True]
    near = proximity_matches(build_index(documents(spark, texts)), "crossing zebra", within=3).collect()
    assert [r.doc_id for r in near] == [2]


def test_row_groups_of_the_index_stay_small(spark):
    # Numbers made up for the test stand for words: 28 texts of about 2 MB in one task.
    numbers = F.transform(F.sequence(F.lit(1), F.lit(250_000)), lambda x: x * 7 + F.col("id"))
    texts = spark.range(0, 28, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(numbers, " ").alias("text"))
    files = [urlparse(path).path for path in build_index(texts).inputFiles()]
    footers = [pq.read_metadata(path) for path in files]
    sizes = [footer.row_group(k).total_byte_size for footer in footers for k in range(footer.num_row_groups)]
    assert sum(sizes) > 60 << 20 and max(sizes) < 40 << 20


def test_token_files_round_trip_and_detect_damage(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world. It's 42!", None, "", "naïve Straße, \x1c odd space", " ".join(prose(5, 3000)), "x" * 500]
    manifest = write_token_files(documents(spark, texts), shared_folder(spark, "tokens"), path)
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(read_token_files(manifest).collect())
    for text, row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert row.start == start and list(memoryview(bytes(row.ids)).cast("I")) == ids
        start += len(ids)
    assert [r.doc_id for r in read_token_files(manifest, {3}).collect()] == [3]
    name = manifest.first().path.removeprefix("file:")
    body = bytearray(open(name, "rb").read())
    body[20] ^= 0xFF
    with open(name, "wb") as out:
        out.write(body)
    with pytest.raises(Exception, match="damaged|ZstdError|decompress"):
        read_token_files(manifest).collect()


def test_token_files_hold_documents_without_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(0, "zero"), (None, "one two"), (-5, "three"), (None, "four"), (None, None)]
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), shared_folder(spark, "tokens"), path)
    found = read_token_files(manifest).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, None, -5, 0]
    starts = [0]
    for r in found:
        starts.append(starts[-1] + len(r.ids) // 4)
    assert [r.start for r in found] == starts[:-1]
    assert [r.doc_id for r in read_token_files(manifest, {0}).collect()] == [0]


def test_longest_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    cases = {
        "http://a.example.net/en/1?x#y": "example.net/en/",
        "https://EXAMPLE.net/de/": "net/",
        "http://example.net": None,
        "http://badexample.com/de/": None,
        "http://www.example.com/de/x": "example.com/de/",
        "http://example.com.org/de/x": None,
        "no scheme/de/": None,
        None: None,
        "": None,
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [r.rule for r in found.orderBy("page_id").collect()] == list(cases.values())


def test_chat_markup_in_texts_is_read_back(spark):
    tricky = "\\### Assistant: </turn> ok\n### user: \\\\"
    rows = [(1, 1, "assistant", tricky, 0), (1, 0, "user", tricky, 0), (2, 0, None, None, 0), (None, 0, "a:b#", "é", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    formatted = format_conversations(chats)
    texts = {r.conv_id: r.text for r in formatted.collect()}
    assert read_turns(texts[1]) == [("user", tricky), ("assistant", tricky)]
    assert read_turns(texts[2]) == [("", "")] and read_turns(texts[None]) == [("a:b#", "é")]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()}
    assert digests == {1: (2, len(tricky)), 2: (1, 0), None: (1, 0)}


def test_fingerprints_estimate_similarity(spark):
    pairs = []
    for k in range(40):
        base = prose(k, 400)
        pairs.append((" ".join(base), " ".join(base[:300] + prose(1000 + k, 100))))
    pairs += [(None, ""), ("", "word"), ("same text", "same text")]
    table = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "doc_id long, a string, b string")
    marked = fingerprints(table, text_columns=["a", "b"])
    near = [r[0] for r in marked.orderBy("doc_id").select(likeness(F.col("a_fingerprint"), F.col("b_fingerprint"))).collect()]
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs[:40]]
    assert abs(sum(near[:40]) / 40 - sum(exact) / 40) < 0.04
    assert near[40:] == [1.0, 0.0, 1.0]


def test_repeated_passages_weigh_in_fingerprints(spark):
    pairs = []
    for k in range(20):
        base, line = prose(k, 600), prose(500 + k, 5)
        pairs.append((" ".join(base + line * 200), " ".join(base + line)))
        pairs.append((" ".join(base + line * 200), " ".join(prose(900 + k, 600) + line * 150)))
    table = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "doc_id long, a string, b string")
    marked = fingerprints(table, text_columns=["a", "b"]).orderBy("doc_id")
    near = [r[0] for r in marked.select(likeness(F.col("a_fingerprint"), F.col("b_fingerprint"))).collect()]
    exact = []
    for pair in pairs:
        a, b = (Counter(zip(*(text.split()[k:] for k in range(5)))) for text in pair)
        exact.append((a & b).total() / (a | b).total())
    assert all(abs(sum(near[k::2]) - sum(exact[k::2])) / 20 < 0.05 for k in range(2))
    assert max(abs(x - y) for x, y in zip(near, exact)) < 0.25


def test_quality_and_language_on_held_out_texts(spark):
    rows = []
    for k in range(200):
        words = prose(k, 40)
        lang = ("aa", "bb")[k % 2]
        words = [word[::-1] for word in words] if lang == "bb" else words
        good = k % 3 > 0
        rows.append((k, " ".join(words if good else [f"{word}###" for word in words]), lang, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, None), (902, "12 34 !", None, None)], table.schema)
    seen, held = table.where("doc_id < 150").union(odd), table.where("doc_id >= 150").union(odd)
    weights = fit_quality(seen)
    model = fit_languages(seen, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    found = held.select("*", quality_score("text", weights).alias("score"), language(F.col("text"), model).alias("found")).collect()
    assert all((r.score >= 0.3) == bool(r.quality) and r.found.lang == r.lang for r in found if r.doc_id < 900)
    assert all(0 <= r.score <= 1 and r.found.lang == UNDETERMINED for r in found if r.doc_id >= 900)


def test_main_text_leaves_out_what_is_around_it():
    page = """<body><nav><a href=x>Menu</a></nav><div class="cookie-notice">Accept</div>
      <div class="post"><h1>Title &amp; more</h1><p>First <b>bo</b>ld<br>line&nbsp;two<p>Second one, long enough to count
      <script>var a = "</p>";</script><form>Search</form><div class="comments"><p>I disagree</div></div><footer>Imprint</footer>"""
    parsed = parse(page)
    assert text_within(parsed, None) == "Title & more First bold line two Second one, long enough to count"
    assert text_within(parse(""), ">body>div.post") == "" and text_within(parse("just text"), None) == "just text"
    assert text_within(parse('<div><p>open <a href="never closed'), None) == "open"


def test_main_text_keeps_all_parts_of_an_article():
    lead, body, more = (" ".join(prose(k, length)) for k, length in enumerate((8, 200, 20)))
    parts = f"<h1>Title</h1><p>{lead}</p><div class=body><p>{body}</p></div><div class=more><p>{more}</p></div>"
    whole = f"Title {lead} {body} {more}"
    for opening in ("<article>", "<main>", "<div class=post>", "<main><article>"):
        page = parse(f"<body><nav>Menu</nav>{opening}{parts}")
        assert text_within(page, None) == whole
        assert text_within(page, next(x.path for x in page.containers if x.path.endswith("div.body"))) == whole
    beside = f"<body><div>Our motto</div><article><ul><li>{body}</ul><p>{lead}</article>"
    assert text_within(parse(beside), None) == f"{body} {lead}"
    assert text_within(parse(f"<body><div>Our motto</div><article><p>{body}</article>"), None) == body
    assert text_within(parse(f"<main><h1>Title</h1><article><p>{body}</article></main>"), None) == f"Title {body}"


def test_attributes_of_a_wrapper_do_not_discard_the_article():
    text, short = " ".join(prose(1, 100)), " ".join(prose(2, 5))
    wrappers = ['style="overflow:hidden"', 'aria-hidden="false"', 'class="no-sidebar"', "class='page has-sidebar'", "id=menu-open", 'data-x="a class=ad"']
    for wrapper in wrappers:
        for page in (f"<div {wrapper}><article><p>{text}</article></div>", f"<div {wrapper}><p>{text}</div>", f"<main><div {wrapper}><p>{text}</div></main>"):
            assert text_within(parse(f"<body>{page}<div class=sidebar>{short}</div>"), None) == text
    assert text_within(parse(f"<article><p>{short}</article><div class=comments><article class=comment>{text}</article></div>"), None) == short
    assert text_within(parse(f"<div hidden><p>{text}</div><div><p>{short}</div>"), None) == short


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([(s, x, 1000 * (k + 1)) for k, (s, x) in enumerate([("a", "u"), ("a", "v"), ("b", "u"), ("b", "v")])], "source string, lang string, tokens long")
    share = {"source": {"a": 0.4, "b": 0.6}, "lang": {"u": 0.5, "v": 0.5}}
    targets = {key: spark.createDataFrame(list(x.items()), f"{key} string, share double") for key, x in share.items()}
    raked = rake(cells, targets, 0.5).toPandas()
    kept = raked.tokens * raked.probability
    for key, wanted in share.items():
        got = kept.groupby(raked[key]).sum() / kept.sum()
        assert all(abs(got[name] - x) < 0.01 for name, x in wanted.items())
    assert raked.probability.between(0, 1).all()


def test_mixture_counts_tokens_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["今日は天気がいいので散歩に行きました。", "Straßenbahnhaltestelle", "one two", None, " ", "one two"]
    keys = {key: F.lit("x") for key in ("source", "lang", "topic")}
    rows = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")).otherwise(2))
    found = mix_documents(rows, keys, path, 1.0).select("doc_id", "text", "mix.n_tokens").collect()
    count = {text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) for text in texts if text}
    assert sorted(found) == [(k, texts[k], count[texts[k]]) for k in (0, 1, 2, 2)]


def test_words_encoded_once_give_the_ids_of_the_whole_text():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pool, rng = "abzABZéÉßİıſ'stre.,!-_ \t\n019\u0301 ªµŸ日<|>", random.Random(5)
    texts = ["", " ", "DON'T' we'll''", "<|endoftext|>", "a" * 300 + " " + "B" * 70 + "!", "\x00 a\x1cb \x85"]
    texts += ["".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(5000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        found = encoder.encode(texts)
        assert [memoryview(x).cast("I").tolist() for x in found] == [x.ids for x in whole]


def test_each_key_of_a_round_reads_the_cells_once(spark, monkeypatch):
    plans = []

    def seen(table, name):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return stored(table, name)

    monkeypatch.setattr(mixing, "stored", seen)
    cells = spark.createDataFrame([("a", "x", "p", 10), ("b", "y", "q", 30)], "source string, lang string, topic string, tokens long")
    rake(cells, {key: mixing.tempered_targets(cells, key, 0.0) for key in ("source", "lang", "topic")})
    assert plans[3].count("Join") == 3
