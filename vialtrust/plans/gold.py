"""Gold layer: a star schema of four dimensions and two facts with dense surrogate keys.

Dimension lookups are plain left joins on the natural key. They carry no broadcast hint:
the citizen dimension grows with the data, so adaptive execution decides at run time
(from measured sizes) between a broadcast and a sort-merge join, and splits a skewed
citizen partition (the placeholder ID) when it sort-merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.operators.keys import dense_key


def run_stamp(run_ts: dt.datetime):
    """The run timestamp as a TIMESTAMP_NTZ literal."""
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def dim_citizen(classes: DataFrame, exams: DataFrame, licenses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every citizen of any curated feed, keyed 1..N: first citizens with a class by ID,
    then citizens with an exam but no class by ID, then licence-only citizens by update
    date descending and then ID."""
    no_day = F.lit(None).cast("int")
    seen = (
        classes.select("ID_ciudadano", F.lit(1).alias("_grp"), no_day.alias("_neg_day"))
        .unionByName(exams.select("ID_ciudadano", F.lit(2).alias("_grp"), no_day.alias("_neg_day")))
        .unionByName(
            licenses.select(
                "ID_ciudadano",
                F.lit(3).alias("_grp"),
                (-F.datediff(F.col("fecha_actualizacion_date"), F.lit(dt.date(1970, 1, 1)))).alias("_neg_day"),
            )
        )
    )
    first_seen = seen.groupBy("ID_ciudadano").agg(F.min(F.struct("_grp", "_neg_day")).alias("_first"))
    keyed = dense_key(
        first_seen,
        [F.col("_first._grp"), F.col("_first._neg_day"), F.col("ID_ciudadano")],
        "sk_ciudadano",
    )
    return keyed.select(
        "ID_ciudadano",
        "sk_ciudadano",
        F.date_format(run_stamp(run_ts), "yyyyMMddHHmmss").alias("_gold_run_id"),
        run_stamp(run_ts).alias("_created_at"),
    )


def dim_date(classes: DataFrame, exams: DataFrame, licenses: DataFrame) -> DataFrame:
    """Distinct observed dates (not a gap-free calendar) with calendar parts, keyed by date."""
    dates = (
        classes.select(F.col("fecha_date").alias("fecha"))
        .unionByName(exams.select(F.col("fecha_date").alias("fecha")))
        .unionByName(licenses.select(F.col("fecha_actualizacion_date").alias("fecha")))
        .filter(F.col("fecha").isNotNull())
        .distinct()
    )
    keyed = dense_key(dates, [F.col("fecha")], "sk_fecha")
    return keyed.select(
        "fecha",
        "sk_fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        F.quarter("fecha").alias("trimestre"),
        F.date_format("fecha", "MMMM").alias("nombre_mes"),
        F.dayofweek("fecha").isin(1, 7).alias("es_fin_semana"),
    )


def dim_instructor(classes: DataFrame) -> DataFrame:
    """Distinct normalised instructors keyed by the smallest (ID, day, kind with nulls last)
    they taught, then by name."""
    firsts = (
        classes.filter(F.col("instructor_norm").isNotNull())
        .groupBy("instructor_norm")
        .agg(
            F.min(
                F.struct(
                    "ID_ciudadano",
                    "fecha_date",
                    F.col("clase_norm").isNull().alias("_kind_null"),
                    "clase_norm",
                )
            ).alias("_first")
        )
    )
    keyed = dense_key(
        firsts,
        [
            F.col("_first.ID_ciudadano"),
            F.col("_first.fecha_date"),
            F.col("_first._kind_null"),
            F.col("_first.clase_norm"),
            F.col("instructor_norm"),
        ],
        "sk_instructor",
    )
    return keyed.select("instructor_norm", "sk_instructor")


def _citizen_keys(dim_cit: DataFrame) -> DataFrame:
    return dim_cit.select("ID_ciudadano", "sk_ciudadano")


def _date_keys(dim_dt: DataFrame, as_col: str) -> DataFrame:
    return dim_dt.select(F.col("fecha").alias(as_col), "sk_fecha")


def fact_classes(classes: DataFrame, dim_cit: DataFrame, dim_dt: DataFrame, dim_ins: DataFrame) -> DataFrame:
    """One row per curated class with its citizen, date and instructor keys."""
    keyed = dense_key(
        classes.select(
            "ID_ciudadano", "fecha_date", "clase_norm", "instructor_norm", "horas", "es_practica", "horas_acum_ciudadano"
        ),
        [F.col("ID_ciudadano"), F.col("fecha_date"), F.col("clase_norm").asc_nulls_last()],
        "sk_fact_cea",
    )
    joined = (
        keyed.join(_citizen_keys(dim_cit), "ID_ciudadano", "left")
        .join(_date_keys(dim_dt, "fecha_date"), "fecha_date", "left")
        .join(dim_ins.select("instructor_norm", "sk_instructor"), "instructor_norm", "left")
    )
    return joined.select(
        "sk_fact_cea",
        "sk_ciudadano",
        "sk_fecha",
        "sk_instructor",
        "clase_norm",
        "horas",
        "es_practica",
        "horas_acum_ciudadano",
        "fecha_date",
    )


def fact_exams(exams: DataFrame, dim_cit: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """One row per curated exam with its citizen and date keys."""
    keyed = dense_key(
        exams.select("ID_ciudadano", "fecha_date", "tipo_examen_norm", "resultado_aprobado", "examenes_aprobados_acum"),
        [F.col("ID_ciudadano"), F.col("fecha_date"), F.col("tipo_examen_norm").asc_nulls_last()],
        "sk_fact_crc",
    )
    joined = keyed.join(_citizen_keys(dim_cit), "ID_ciudadano", "left").join(
        _date_keys(dim_dt, "fecha_date"), "fecha_date", "left"
    )
    return joined.select(
        "sk_fact_crc",
        "sk_ciudadano",
        "sk_fecha",
        "tipo_examen_norm",
        "resultado_aprobado",
        "examenes_aprobados_acum",
        "fecha_date",
    )


def dim_license(licenses: DataFrame, dim_cit: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Current licence per citizen (type 1) keyed by update date descending, then ID."""
    columns = ["estado_licencia_norm", "licencia_activa", "dias_desde_actualizacion"]
    keyed = dense_key(
        licenses.select("ID_ciudadano", "fecha_actualizacion_date", *columns), [F.col("fecha_actualizacion_date").desc(), F.col("ID_ciudadano")], "sk_runt"
    )
    joined = keyed.join(_citizen_keys(dim_cit), "ID_ciudadano", "left").join(
        _date_keys(dim_dt, "fecha_actualizacion_date"), "fecha_actualizacion_date", "left"
    )
    return joined.select(
        "sk_runt",
        "sk_ciudadano",
        "sk_fecha",
        "estado_licencia_norm",
        "licencia_activa",
        "dias_desde_actualizacion",
    )
