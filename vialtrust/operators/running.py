"""Running totals that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    key: str,
    day: str,
    within_day: Sequence[Column],
    value: Column,
    out: str,
    null_when_value_null: bool = False,
) -> DataFrame:
    """Cumulative sum of `value` per `key`, ordered by `day` and then `within_day`.

    A plain window partitioned by `key` sends every row of a key to one task, which a
    placeholder ID holding a large share of all rows would overload. Instead the total
    is split in two: a window over (key, day) gives the running sum inside a day, and the
    per-day sums, one row per (key, day) and so bounded by the calendar, give the total of
    the earlier days. Both windows and the per-day aggregate share one hash partitioning
    on (key, day); callers that hash-partition the input on (key, day) beforehand let an
    earlier window on a finer key reuse that same shuffle.

    Nulls in `value` are skipped by the sum; with `null_when_value_null` the output is
    null on such a row while later rows keep counting earlier values.
    """
    v = value.cast("long")
    in_day = Window.partitionBy(key, day).orderBy(*within_day).rowsBetween(Window.unboundedPreceding, 0)
    with_day = df.withColumn("_rt_value", v).withColumn("_rt_in_day", F.sum("_rt_value").over(in_day))
    per_day = with_day.groupBy(key, day).agg(F.sum("_rt_value").alias("_rt_day_sum"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select(key, day, F.coalesce(F.sum("_rt_day_sum").over(before), F.lit(0)).alias("_rt_prior"))
    joined = with_day.join(prior, [key, day], "left")
    total = F.col("_rt_prior") + F.coalesce(F.col("_rt_in_day"), F.lit(0))
    if null_when_value_null:
        total = F.when(F.col("_rt_value").isNotNull(), total)
    return joined.withColumn(out, total.cast("long")).drop("_rt_value", "_rt_in_day", "_rt_prior")


# A key with more rows than this is dealt over several tasks by day.
HEAVY_KEY_ROWS = 200_000
# Marks the days of heavy keys in dealt rows; null for all other keys.
HEAVY_DAY = "_heavy_day"


def deal_by_key(
    df: DataFrame, key: str, day: str, heavy_rows: int = HEAVY_KEY_ROWS, counted: DataFrame | None = None
) -> DataFrame:
    """Bring all rows of a key into one task, those of a heavy key all rows of a day.

    The added column HEAVY_DAY tells both apart. Windows partitioned by `key`, HEAVY_DAY and
    any further columns need no other shuffle. `counted` may give the rows whose keys are
    counted, where they take less work to read than those of `df`.
    """
    heavy = (df if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > heavy_rows)
    marked = df.join(F.broadcast(heavy.select(key, F.lit(True).alias("_heavy"))), key, "left")
    return marked.withColumn(HEAVY_DAY, F.when(F.col("_heavy"), F.col(day))).drop("_heavy").repartition(key, HEAVY_DAY)


def running_total_of_dealt(
    df: DataFrame,
    key: str,
    day: str,
    within_day: Sequence[Column],
    value: Column,
    out: str,
    null_when_value_null: bool = False,
) -> DataFrame:
    """`running_total` of rows from `deal_by_key`, which are not shuffled again.

    The totals of a heavy key's earlier days are added from their own small table: there are
    few heavy keys, and each has a row for a day of the calendar.
    """
    valued = df.withColumn("_rt_value", value.cast("long"))
    so_far = Window.partitionBy(key, HEAVY_DAY).orderBy(day, *within_day).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(HEAVY_DAY).rowsBetween(Window.unboundedPreceding, -1)
    per_day = valued.filter(F.col(HEAVY_DAY).isNotNull()).groupBy(key, HEAVY_DAY).agg(F.sum("_rt_value").alias("_rt_day_sum"))
    prior = per_day.select(key, HEAVY_DAY, F.sum("_rt_day_sum").over(before).alias("_rt_prior"))
    total = F.coalesce(F.col("_rt_prior"), F.lit(0)) + F.coalesce(F.col("_rt_so_far"), F.lit(0))
    if null_when_value_null:
        total = F.when(F.col("_rt_value").isNotNull(), total)
    summed = valued.withColumn("_rt_so_far", F.sum("_rt_value").over(so_far))
    joined = summed.join(F.broadcast(prior), [key, HEAVY_DAY], "left")
    return joined.withColumn(out, total.cast("long")).drop("_rt_value", "_rt_so_far", "_rt_prior", HEAVY_DAY)
