"""Deduplication operators: keep the latest row per key, and mark exact duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under `order` (give descending columns for "latest").

    Null keys group together. Written as row_number() == 1 so that Spark plans a
    per-partition top-1 (WindowGroupLimit) before the shuffle: superseded rows of a hot
    key are dropped map-side and never cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def superseded_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], winner_col: str,
                    winner_value: str) -> DataFrame:
    """Every row except the first per key under `order`, with the winner's `winner_value`
    column attached as `winner_col`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).withColumn(winner_col, F.first(winner_value).over(w))
    return ranked.filter(F.col("_rank") > 1).drop("_rank")
