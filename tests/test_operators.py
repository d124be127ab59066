"""Distributed operators against brute-force versions on built rows, including a hot key."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from vialtrust.operators.keys import dense_key
from vialtrust.operators.profile import duplicate_profile, null_profile, numeric_profiles
from vialtrust.operators.quantiles import column_quantiles, exact_quantiles
from vialtrust.operators.running import deal_by_key, running_total, running_total_of_dealt
from vialtrust.plans.quality import quality_report


def test_dense_key_equals_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 5003).alias("v"), F.col("id")
    )
    keyed = dense_key(df, [F.col("g").desc(), F.col("v"), F.col("id")], "sk")
    brute = df.withColumn("exp", F.row_number().over(Window.orderBy(F.col("g").desc(), "v", "id")))
    joined = keyed.join(brute, "id")
    assert joined.filter("sk != exp").count() == 0
    assert keyed.count() == 5000


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    assert dense_key(df, [F.col("v")], "sk").count() == 0


def test_running_total_with_hot_key_and_nulls(spark):
    rows = []
    for i in range(3000):
        key = 9999999999 if i % 3 else i % 50  # one key holds two thirds of the rows
        day = i % 97
        kind = None if i % 11 == 0 else f"k{i % 5}"
        value = None if i % 13 == 0 else i % 6
        rows.append((i, key, day, kind, value))
    df = spark.createDataFrame(rows, "id bigint, key bigint, day int, kind string, value bigint")
    # One row per (key, day, kind), as after the same-day rule.
    df = df.dropDuplicates(["key", "day", "kind"])
    got = running_total(df, "key", "day", [F.col("kind").asc_nulls_last()], F.col("value"), "acc", True)
    w = Window.partitionBy("key").orderBy("day", F.col("kind").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("exp", F.when(F.col("value").isNotNull(), F.sum("value").over(w)))
    diff = got.join(brute.select("id", "exp"), "id").filter(~F.col("acc").eqNullSafe(F.col("exp")))
    assert diff.count() == 0
    assert got.count() == df.count()


def test_running_total_of_dealt_rows_equals_a_plain_window(spark):
    # Key 0 holds half of the rows, and two rows have no key.
    rows = [(0 if i % 2 else 1 + i % 40, i // 9, f"k{i % 9}", None if i % 13 == 0 else i % 6) for i in range(2000)]
    df = spark.createDataFrame([*rows, (None, 3, "k", 1), (None, 4, "k", 2)], "key bigint, day int, kind string, value bigint")
    dealt = deal_by_key(df, "key", "day", heavy_rows=500)
    assert [r.key for r in dealt.filter("_heavy_day is not null").select("key").distinct().collect()] == [0]
    got = running_total_of_dealt(dealt, "key", "day", [F.col("kind")], F.col("value"), "acc", True)
    w = Window.partitionBy("key").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("acc", F.when(F.col("value").isNotNull(), F.sum("value").over(w)))
    assert sorted(map(str, got.select(brute.columns).collect())) == sorted(map(str, brute.collect()))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 20, 1001)  # many ties
    b = rng.normal(size=10)
    u = rng.permutation(5000) / 3  # all different, spread over many slices
    rows = [("a", float(x), i) for i, x in enumerate(a)] + [("b", float(x), i) for i, x in enumerate(b)] + [("c", None, 0)]
    rows += [("u", float(x), 0) for x in u] + [("one", 4.5, 0)]
    df = spark.createDataFrame(rows, "g string, x double, t bigint")
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, "g", "x", [0.25, 0.5, 0.75]).collect()}
    assert set(got) == {"a", "b", "u", "one"}
    for g, values in (("a", a), ("b", b), ("u", u), ("one", [4.5])):
        n, *qs = got[g]
        assert n == len(values)
        assert np.allclose(qs, np.quantile(values, [0.25, 0.5, 0.75]))


def test_column_quantiles_match_numpy(spark):
    df = spark.range(0, 40_000, 1, 8).select(
        ((F.col("id") * 7919) % 40_009).alias("u"), (F.col("id") % 3).cast("int").alias("t"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") % 5 == 0, F.col("id") / 7).alias("d"),
    )
    values = df.toPandas()
    found = column_quantiles(df, ["u", "t", "none", "d"], [0.25, 0.5, 0.75, 1.0])
    got = {r.columna: tuple(r)[1:] for r in found.collect()}
    assert set(got) == {"u", "t", "d"}
    for c, qs in got.items():
        assert np.allclose(qs, np.quantile(values[c].dropna(), [0.25, 0.5, 0.75, 1.0]))


def test_column_quantiles_with_misleading_estimates(spark, monkeypatch):
    df = spark.range(1001).select(F.col("id").alias("x"))
    for far in (0, 1000):  # both estimates lie on the same side of the quartiles
        monkeypatch.setattr(F, "percentile_approx", lambda c, edges, _, far=far: F.array(*[F.max(F.lit(float(far)))] * len(edges)))
        assert tuple(column_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first())[1:] == (250.0, 500.0, 750.0)


def test_dense_key_keeps_every_row_with_wide_columns(spark):
    rows = spark.range(120_000).select(
        F.xxhash64("id").alias("k"), *(F.concat(F.lit(f"{c}-"), F.sha2(F.col("id").cast("string"), 256)).alias(f"c{c}") for c in range(4))
    )
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for partitions, coalesce in (("8", "true"), ("16", "false")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
            keyed = dense_key(rows, [F.col("k")], "sk").toPandas().sort_values("k")
            assert keyed["sk"].tolist() == list(range(1, 120_001))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_profiles_of_a_table_with_copies_and_nulls(spark):
    rows = [(1, "a|b", None, 2.5), (1, "a|b", None, 2.5), (1, "a", "b", 2.5), (None, None, "x", 7.0), (None, "x", None, 7.0), (1, "a|b", None, 2.5)]
    df = spark.createDataFrame(rows, "n int, s string, t string, d double")
    assert [tuple(r) for r in duplicate_profile(df, "t1").collect()] == [("t1", 6, 2, 33.33)]
    nulls = {r.columna: (r.nulos, r.pct_nulos) for r in null_profile(df, "t1").collect()}
    assert nulls == {"n": (2, 33.33), "s": (1, 16.67), "t": (4, 66.67), "d": (0, 0.0)}
    numbers = {r.columna: tuple(r)[2:] for r in numeric_profiles({"t1": df, "none": df.limit(0)}).filter("tabla = 't1'").collect()}
    assert numbers == {"n": (4, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0), "d": (6, 4.0, 2.32, 2.5, 2.5, 2.5, 5.88, 7.0)}
    empty = duplicate_profile(df.limit(0), "t1").collect() + null_profile(df.limit(0), "t1").filter("columna = 'n'").collect()
    assert [tuple(r) for r in empty] == [("t1", 0, None, None), ("t1", "n", 0, None)]


def test_quality_report_holds_every_metric_of_the_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (4, None)], "n int, s string")
    parts = duplicate_profile(df, "t1"), null_profile(df, "t1"), numeric_profiles({"t1": df})
    found = {(r.columna, r.metrica): r.valor for r in quality_report(*parts).collect()}
    assert len(found) == quality_report(*parts).count()
    assert {2.0, 33.33, 1.0, 4.0, 1.73} <= set(found.values())
