"""Readers for the landed feed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vialtrust.config import FeedSpec


class MissingColumnsError(ValueError):
    """A feed lacks columns the job requires."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(f"{source}: missing required columns: {', '.join(missing)}")


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base directory: a '<name>.parquet' file or directory."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def check_required_columns(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Fail with the names of the required columns a feed lacks; metadata only, no job."""
    present = set(df.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnsError(spec.name, missing)
    return df


def read_feed(spark: SparkSession, base_dir: str, spec: FeedSpec) -> DataFrame:
    return check_required_columns(read_table(spark, base_dir, spec.name), spec)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a table with fewer files than cores over all cores.

    A small table may lie in one file with one row group, which a single task reads; that
    task would then also parse and normalise every row. Tables of many files are left as
    they are, and no row is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 0 < len(df._jdf.inputFiles()) < cores else df
