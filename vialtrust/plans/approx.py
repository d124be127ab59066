"""Cheap approximate monitors: distinct citizens, hour quartiles, busiest instructors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.config import FEEDS

# Relative standard deviation of the HyperLogLog++ distinct-count sketch (2% bound = 4 sigma).
DISTINCT_RSD = 0.005
# Accuracy of the quantile sketch: rank error at most n / accuracy (1% bound needs 100).
QUANTILE_ACCURACY = 10000
TOP_INSTRUCTORS = 20


def citizens_per_source(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct citizens per bronze feed, from a mergeable sketch."""
    parts = [
        bronze_by_feed[s.name].agg(F.approx_count_distinct("ID_ciudadano", DISTINCT_RSD).cast("double").alias("ciudadanos_aprox"))
        .select(F.lit(s.name).alias("_source"), "ciudadanos_aprox")
        for s in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hours_quartiles(classes: DataFrame) -> DataFrame:
    """Approximate quartiles of class hours (values present in the data)."""
    q = F.percentile_approx("horas", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return classes.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p25"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p75"),
    )


def top_instructors(classes: DataFrame, k: int = TOP_INSTRUCTORS) -> DataFrame:
    """The `k` busiest instructors by curated classes. Counts come from a partially
    aggregated group-by (one row per instructor and task before the shuffle), which is
    exact and as cheap as a sketch; the top-k is a bounded take-ordered."""
    counts = (
        classes.filter(F.col("instructor_norm").isNotNull())
        .groupBy("instructor_norm")
        .agg(F.count(F.lit(1)).alias("clases_aprox"))
    )
    return counts.orderBy(F.col("clases_aprox").desc(), F.col("instructor_norm")).limit(k)
