"""Licence status history (type 2 versions) and the transitions between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def license_history(day_versions: DataFrame) -> DataFrame:
    """Versions of each citizen's licence status with validity ranges.

    `day_versions` holds one row per (citizen, update day). A version starts at the first
    day and at every day whose status differs from the previous day's (null equal to
    null). The per-citizen windows run over update days, so their size is bounded by the
    calendar even for a citizen ID that carries a large share of all rows.
    """
    by_day = Window.partitionBy("ID_ciudadano").orderBy("fecha_actualizacion_date")
    prev = F.lag("estado_licencia_norm").over(by_day)
    starts = day_versions.select(
        "ID_ciudadano",
        "fecha_actualizacion_date",
        "estado_licencia_norm",
        F.when(F.row_number().over(by_day) == 1, F.lit(True))
        .otherwise(~F.col("estado_licencia_norm").eqNullSafe(prev))
        .alias("_start"),
    )
    numbered = starts.withColumn(
        "version", F.sum(F.col("_start").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    versions = numbered.filter("_start").select(
        "ID_ciudadano", "version", "estado_licencia_norm", F.col("fecha_actualizacion_date").alias("valido_desde")
    )
    by_version = Window.partitionBy("ID_ciudadano").orderBy("version")
    return versions.withColumn("valido_hasta", F.lead("valido_desde").over(by_version)).withColumn(
        "es_actual", F.col("valido_hasta").isNull()
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Changes between consecutive versions: how many, and by how many citizens."""
    by_version = Window.partitionBy("ID_ciudadano").orderBy("version")
    pairs = history.select(
        "ID_ciudadano",
        F.lag("estado_licencia_norm").over(by_version).alias("estado_desde"),
        F.col("estado_licencia_norm").alias("estado_hacia"),
        "version",
    ).filter(F.col("version") > 1)
    return pairs.groupBy("estado_desde", "estado_hacia").agg(
        F.count(F.lit(1)).alias("cambios"), F.count_distinct("ID_ciudadano").alias("ciudadanos")
    )
