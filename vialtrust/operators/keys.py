"""Dense surrogate keys 1..N in a given order, without a single-task global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.session import store

# monotonically_increasing_id() holds the partition above this many bits and the row's
# number within it below them.
_ROW_BITS = 33


def dense_key(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number rows 1..N without gaps in `order`, which must be a total order.

    A global row_number() window runs in a single task. Here the rows are range-
    partitioned and sorted on `order`, so each partition holds a contiguous slice of it,
    and every row is stored together with its partition and its place there. Both the rows
    and the slices' sizes are then read from that one copy. Computing the slices twice
    would not do: Spark samples their boundaries anew and may merge them differently, and
    rows would be lost or numbered twice.

    All columns of `df` are written, so select only the needed ones beforehand.
    """
    place = F.monotonically_increasing_id()
    sliced = store(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_dk_place", place), "keyed")
    block = F.shiftright("_dk_place", _ROW_BITS)
    sizes = sliced.groupBy(block.alias("_dk_block")).agg(F.count(F.lit(1)).alias("_dk_size"))
    before = Window.orderBy("_dk_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_dk_block", F.coalesce(F.sum("_dk_size").over(before), F.lit(0)).alias("_dk_offset"))
    within = F.col("_dk_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        sliced.withColumn("_dk_block", block)
        .join(F.broadcast(offsets), "_dk_block")
        .withColumn(out, (F.col("_dk_offset") + within + 1).cast("long"))
        .drop("_dk_block", "_dk_place", "_dk_offset")
    )
