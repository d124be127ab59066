"""Silver layer: normalise, parse dates, keep the latest row per business key, and add
flags and running totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.functions import norm_lower, parse_date, title_words
from vialtrust.operators.dedup import keep_latest
from vialtrust.operators.running import HEAVY_DAY, deal_by_key, running_total_of_dealt

# Normalised class kinds counted as practice ('práctica' with its accent counts too).
PRACTICE_KINDS = ("practica", "práctica")
# Normalised exam results counted as a pass.
PASS_RESULTS = ("aprobado", "aprobada")
# Normalised licence status of an active licence.
ACTIVE_STATUS = "activa"
# Exam types a citizen must have taken; compared exactly, so 'médico' is not 'medico'.
EXAM_TYPES = ("medico", "psicologico", "coordinacion")


def latest_first() -> tuple:
    """Order that puts the latest delivery first: ingest time, then landing sequence."""
    return (F.col("_ingested_at").desc(), F.col("_row_seq").desc())


def dated_classes(bronze: DataFrame) -> DataFrame:
    """Bronze classes with clase_norm and a parsed date; rows whose date does not parse are
    dropped."""
    return (
        bronze.withColumn("clase_norm", norm_lower("clase"))
        .withColumn("fecha_date", parse_date("fecha"))
        .filter(F.col("fecha_date").isNotNull())
    )


def normalized_classes(bronze: DataFrame) -> DataFrame:
    """Bronze classes with clase_norm, instructor_norm and a parsed date; rows whose date
    does not parse are dropped."""
    named = dated_classes(bronze).withColumn("instructor_norm", title_words("instructor"))
    return named.select(*bronze.columns, "clase_norm", "instructor_norm", "fecha_date")


def normalized_exams(bronze: DataFrame) -> DataFrame:
    """Bronze exams with normalised type and result, parsed date and pass flag; rows whose
    date does not parse are dropped."""
    return (
        bronze.withColumn("tipo_examen_norm", norm_lower("tipo_examen"))
        .withColumn("resultado_norm", norm_lower("resultado"))
        .withColumn("fecha_date", parse_date("fecha"))
        .filter(F.col("fecha_date").isNotNull())
        .withColumn("resultado_aprobado", F.coalesce(F.col("resultado_norm").isin(*PASS_RESULTS), F.lit(False)))
    )


def normalized_licenses(bronze: DataFrame) -> DataFrame:
    """Bronze licence updates with normalised status and parsed update date."""
    return (
        bronze.withColumn("estado_licencia_norm", norm_lower("estado_licencia"))
        .withColumn("fecha_actualizacion_date", parse_date("fecha_actualizacion"))
        .filter(F.col("fecha_actualizacion_date").isNotNull())
    )


def _latest_of_day(dated: DataFrame, kind: str, bronze: DataFrame) -> DataFrame:
    """Latest row per (citizen, kind, day), dealt for running totals. This is the only shuffle
    of whole rows, so the fingerprint crosses it as bytes, which take half the room."""
    packed = dated.withColumn("_row_hash", F.unhex("_row_hash"))
    dealt = deal_by_key(packed, "ID_ciudadano", "fecha_date", counted=bronze)
    latest = keep_latest(dealt, ["ID_ciudadano", HEAVY_DAY, kind, "fecha_date"], latest_first())
    return latest.withColumn("_row_hash", F.lower(F.hex("_row_hash")))


def silver_classes(bronze: DataFrame) -> DataFrame:
    """Latest row per (citizen, kind, day), practice flag and running hours per citizen."""
    columns = [*bronze.columns, "clase_norm", "instructor_norm", "fecha_date", "es_practica", "horas_acum_ciudadano"]
    latest = _latest_of_day(dated_classes(bronze), "clase_norm", bronze)
    flagged = latest.withColumn("instructor_norm", title_words("instructor")).withColumn(
        "es_practica", F.coalesce(F.col("clase_norm").isin(*PRACTICE_KINDS), F.lit(False))
    )
    return running_total_of_dealt(
        flagged,
        key="ID_ciudadano",
        day="fecha_date",
        within_day=[F.col("clase_norm").asc_nulls_last()],
        value=F.col("horas"),
        out="horas_acum_ciudadano",
        null_when_value_null=True,
    ).select(*columns)


def silver_exams(bronze: DataFrame) -> DataFrame:
    """Latest row per (citizen, type, day) and running count of passes per citizen."""
    columns = [
        *bronze.columns, "tipo_examen_norm", "resultado_norm", "fecha_date", "resultado_aprobado", "examenes_aprobados_acum",
    ]
    return running_total_of_dealt(
        _latest_of_day(normalized_exams(bronze), "tipo_examen_norm", bronze),
        key="ID_ciudadano",
        day="fecha_date",
        within_day=[F.col("tipo_examen_norm").asc_nulls_last()],
        value=F.col("resultado_aprobado").cast("long"),
        out="examenes_aprobados_acum",
    ).select(*columns)


def license_day_versions(bronze: DataFrame) -> DataFrame:
    """One licence row per (citizen, update day): the latest delivered for that day."""
    return keep_latest(
        normalized_licenses(bronze), ["ID_ciudadano", "fecha_actualizacion_date"], latest_first()
    )


def silver_licenses(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Current licence per citizen (type 1): latest update day, then latest delivery.

    One top-1 window per citizen over (day, ingest time, sequence) descending selects the
    same row as first keeping the latest delivery per day and then the latest day.
    """
    current = keep_latest(
        normalized_licenses(bronze),
        ["ID_ciudadano"],
        (F.col("fecha_actualizacion_date").desc(), *latest_first()),
    )
    return current.withColumn(
        "licencia_activa", F.coalesce(F.col("estado_licencia_norm") == ACTIVE_STATUS, F.lit(False))
    ).withColumn(
        "dias_desde_actualizacion", F.datediff(F.lit(as_of), F.col("fecha_actualizacion_date")).cast("int")
    )
