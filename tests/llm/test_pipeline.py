"""Pipeline stages on tables whose ids repeat or are missing. All texts are made up for the test."""

import random

from corpus_pipeline import drop_contaminated, keep_one_of_each


def prose(seed: int) -> str:
    return " ".join(f"w{x}" for x in random.Random(seed).choices(range(1000), k=60))


def test_stages_decide_by_row(spark, tmp_path):
    a, b, c, item = (prose(k) for k in range(4))
    schema = "doc_id long, text string"
    rows = [(2, a), (2, a), (None, a), (3, a + " more"), (3, b), (None, c), (None, c), (4, None), (5, None)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, schema), str(tmp_path)).collect()
    assert len(kept) == 5 and {tuple(x) for x in kept} == {(2, a), (3, b), (None, c), (4, None), (5, None)}

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, item), (None, item), (None, b), (2, None)]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, schema), str(tmp_path)).collect()
    assert {tuple(x) for x in kept} == {(1, a), (None, b), (2, None)}
