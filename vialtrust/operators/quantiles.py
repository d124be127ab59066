"""Exact quantiles with linear interpolation, computed from counted values.

Spark's exact `percentile` aggregate keeps a map of every distinct value in the final
task, which a unique key column at scale cannot fit. Here equal values are counted before
anything is shuffled or sorted. The distinct values are then sorted in slices, and the
slices' sizes tell which of them hold the wanted ranks; only those are looked into.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.session import store


def exact_quantiles(long: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Per `group`, the quantiles `qs` of the non-null `value`s: the value at position
    q * (n - 1) (0-based, ascending), interpolated linearly between the closest ranks.

    Returns one row per group with at least one value: `group`, `n`, and columns `q0`,
    `q1`, ... in the order of `qs`.
    """
    values = long.filter(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    counted = values.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_w"))
    in_order = counted.repartitionByRange(group, "_v").sortWithinPartitions(group, "_v")
    sliced = store(in_order.withColumn("_slice", F.spark_partition_id()), "counted-values")

    def position(q: float) -> Column:
        return F.lit(q) * (F.col("n") - 1)

    def below(q: float) -> Column:
        return F.floor(position(q)).cast("long")

    def above(q: float) -> Column:
        return F.ceil(position(q)).cast("long")

    sizes = sliced.groupBy(group, "_slice").agg(F.sum("_w").alias("_size"))
    so_far = Window.partitionBy(group).orderBy("_slice")
    places = sizes.withColumns(
        {"_start": F.sum("_size").over(so_far) - F.col("_size"), "n": F.sum("_size").over(Window.partitionBy(group))}
    )
    ranks = F.array_distinct(F.array(*[f(q) for q in qs for f in (below, above)]))
    held = (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_size"))
    # At most two ranks for each group and quantile.
    wanted = places.withColumn("_rank", F.explode(ranks)).filter(held).drop("_size")
    upwards = Window.partitionBy(group, "_rank").orderBy("_v")
    passed = sliced.join(F.broadcast(wanted), [group, "_slice"]).withColumn("_end", F.col("_start") + F.sum("_w").over(upwards))
    found = passed.filter(F.col("_end") > F.col("_rank")).groupBy(group, "n", "_rank").agg(F.min("_v").alias("_v"))
    by_group = found.groupBy(group, "n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(q: float) -> Column:
        low, high = F.col("_at")[below(q)], F.col("_at")[above(q)]
        return low + (high - low) * (position(q) - below(q))

    return by_group.select(group, "n", *[quantile(q).alias(f"q{i}") for i, q in enumerate(qs)])


# Estimated quantiles are off by at most one rank in this many.
_ESTIMATE = 2_000


def column_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """The quantiles of `exact_quantiles` for number columns of a stored table, as rows of
    `columna`, `q0`, `q1`, ...; a column without values has no row.

    Estimates on both sides of a quantile leave few values between them. Only these are
    shuffled and ranked, behind the exact number of smaller values. Should a quantile lie
    outside its estimates, all values on that side are ranked.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    edges = [min(max(q + side * 2 / _ESTIMATE, 0.0), 1.0) for q in qs for side in (-1, 1)]
    near = df.agg(*[F.percentile_approx(value[c], edges, _ESTIMATE) for c in columns], *[F.count(c) for c in columns]).first()
    wanted = [
        (c, k, q * (near[len(columns) + i] - 1), near[i][2 * k], near[i][2 * k + 1])
        for i, c in enumerate(columns) for k, q in enumerate(qs) if near[i]
    ]
    schema = ", ".join(["columna string", *[f"q{k} double" for k in range(len(qs))]])
    if not wanted:
        return df.sparkSession.createDataFrame([], schema)
    sides = df.agg(*[F.count_if(x) for c, _, _, low, high in wanted for x in (value[c] < low, value[c] <= high)]).first()
    places, between = [], []
    for i, (c, k, position, low, high) in enumerate(wanted):
        smaller, up_to = sides[2 * i], sides[2 * i + 1]
        inside = value[c].isNotNull()
        if smaller <= math.floor(position):
            inside &= value[c] >= low
        else:
            smaller = 0
        if up_to > math.ceil(position):
            inside &= value[c] <= high
        places.append((i, c, k, position, smaller))
        between.append(F.when(inside, F.struct(F.lit(i).alias("_i"), value[c].alias("_v"))))
    held = df.select(F.explode(F.array_compact(F.array(*between))).alias("_x")).groupBy("_x._i", "_x._v").agg(F.count(F.lit(1)).alias("_w"))
    upwards = Window.partitionBy("_i").orderBy("_v")
    ranked = held.withColumn("_end", F.sum("_w").over(upwards)).join(
        F.broadcast(df.sparkSession.createDataFrame(places, "_i int, columna string, _k int, _position double, _smaller bigint")), "_i"
    )

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_end") + F.col("_smaller") > rank, F.col("_v")))

    found = ranked.groupBy("columna", "_k", "_position").agg(at(F.floor("_position")).alias("_low"), at(F.ceil("_position")).alias("_high"))
    exact = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_position") - F.floor("_position"))
    return found.groupBy("columna").agg(*[F.max(F.when(F.col("_k") == k, exact)).alias(f"q{k}") for k in range(len(qs))])
