"""Table profiles: duplicate rows, nulls per column, and numeric summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vialtrust.functions import pct, record_key
from vialtrust.operators.quantiles import column_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Columns of a numeric profile behind the count.
SUMMARIES = ("media", "desviacion", "minimo", "p25", "p50", "p75", "maximo")


def duplicate_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, rows beyond the first copy among rows equal in every column (nulls equal),
    and their percentage; an empty table reports null duplicates. Rows are told apart by a
    digest, so that long texts aren't shuffled."""
    copies = df.groupBy(F.unhex(record_key(df.columns)).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    agg = copies.agg(F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_dups"))
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    dups = F.when(rows > 0, F.col("_dups")).cast("long")
    return agg.select(
        F.lit(name).alias("tabla"),
        rows.alias("filas"),
        dups.alias("duplicados"),
        F.when(rows > 0, pct(F.col("_dups"), rows)).alias("pct_duplicados"),
    )


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Null count and percentage per column, in one aggregate pass, as long rows."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = agg.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("columna"), F.col(f"_n{i}").alias("nulos")) for i, c in enumerate(df.columns)])
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(name).alias("tabla"), "_c.columna", "_c.nulos", pct(F.col("_c.nulos"), F.col("_rows")).alias("pct_nulos")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns; booleans, dates and timestamps are left out."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_profile(df: DataFrame, name: str) -> DataFrame:
    """Per number column: count, mean, sample standard deviation, extremes and exact
    interpolated quartiles, rounded half up to 2 places (null when there are no values)."""
    return numeric_profiles({name: df})


def numeric_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """`numeric_profile` of several tables at once. Each table is scanned column by column, and
    only values close to a quartile are shuffled."""
    parts = [_column_profiles(df, name) for name, df in tables.items() if numeric_columns(df)]
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "tabla string, columna string, n bigint, " + ", ".join(f"{c} double" for c in SUMMARIES))
    return reduce(DataFrame.unionByName, parts)


def _column_profiles(df: DataFrame, name: str) -> DataFrame:
    columns = numeric_columns(df)
    measures = {"n": F.count, "media": F.avg, "desviacion": F.stddev_samp, "minimo": F.min, "maximo": F.max}
    wide = df.agg(
        *[F.struct(F.lit(c).alias("columna"), *[f(F.col(c).cast("double")).alias(m) for m, f in measures.items()]).alias(f"_c{i}")
          for i, c in enumerate(columns)]
    )
    stats = wide.select(F.explode(F.array(*wide.columns)).alias("_c")).select("_c.*")
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75]).toDF("columna", "p25", "p50", "p75")
    joined = stats.join(F.broadcast(quartiles), "columna", "left")
    return joined.select(F.lit(name).alias("tabla"), "columna", "n", *[F.round(c, 2).alias(c) for c in SUMMARIES])
