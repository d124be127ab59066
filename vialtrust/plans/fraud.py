"""Rule-based fraud alerts (F2-F5) and the keyed alert table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.operators.keys import dense_key
from vialtrust.plans.gold import run_stamp

# Alert codes and severities of the rules.
F2_CODE, F2_SEVERITY = "F2_CEA_MUY_RAPIDO", "ALTA"
F3_CODE, F3_SEVERITY = "F3_LICENCIA_SIN_CRC", "CRITICA"
F4_CODE, F4_SEVERITY = "F4_RESULTADO_CONTRADICTORIO", "CRITICA"
F5_CODE, F5_SEVERITY = "F5_INSTRUCTOR_SOBRECARGADO", "MEDIA"
F1_CODE, F1_SEVERITY = "F1_INSTRUCTOR_APROBACION_ALTA", "ALTA"
# Alert texts.
F2_DETAIL = "CEA completado en %d días"
F3_DETAIL = "Licencia RUNT activa pero sin ningún examen CRC registrado"
F4_DETAIL = "Examen %s con resultados contradictorios el %s"
F5_DETAIL = "Instructor %s con %d clases el %s"
F1_DETAIL = "Instructor %s con %d de %d examenes aprobados el %s"

ALERT_COLUMNS = ("sk_alerta", "ID_ciudadano", "tipo_alerta", "detalle", "severidad", "detectado_en")


def fast_completion(classes: DataFrame, max_days: int) -> DataFrame:
    """citizens whose first-to-last class span is below `max_days` days. Completion
    is not required, so a single class is flagged."""
    spans = classes.groupBy("ID_ciudadano").agg(
        F.datediff(F.max("fecha_date"), F.min("fecha_date")).cast("int").alias("dias_proceso_cea")
    )
    return spans.filter(F.col("dias_proceso_cea") < max_days).select(
        "ID_ciudadano",
        F.lit(F2_CODE).alias("tipo_alerta"),
        F.format_string(F2_DETAIL, F.col("dias_proceso_cea")).alias("detalle"),
        F.lit(F2_SEVERITY).alias("severidad"),
        "dias_proceso_cea",
    )


def license_without_exam(citizens: DataFrame, order: Sequence[str] = ("sk_ciudadano",)) -> DataFrame:
    """active licence and no curated exam at all, read off the citizens' status.
    `order` names the columns that later place the alerts."""
    return citizens.filter(F.col("licencia_activa") & F.col("total_examenes").isNull()).select(
        "ID_ciudadano",
        *order,
        F.lit(F3_CODE).alias("tipo_alerta"),
        F.lit(F3_DETAIL).alias("detalle"),
        F.lit(F3_SEVERITY).alias("severidad"),
    )


def contradictory_results(normalized_exams: DataFrame) -> DataFrame:
    """a pass and a fail for one citizen, exam type and day. Runs on exams before the
    same-day latest-row rule, which would leave one row per key and nothing to compare."""
    groups = (
        normalized_exams.filter(F.col("tipo_examen_norm").isNotNull())
        .groupBy("ID_ciudadano", "tipo_examen_norm", "fecha_date")
        .agg(F.bool_or("resultado_aprobado").alias("_pass"), F.bool_or(~F.col("resultado_aprobado")).alias("_fail"))
    )
    return contradictory_results_from_flags(groups)


def contradictory_results_from_flags(groups: DataFrame) -> DataFrame:
    """F4 alerts from pass and fail flags per (citizen, type, day)."""
    return groups.filter(F.col("_pass") & F.col("_fail")).select(
        "ID_ciudadano",
        "tipo_examen_norm",
        "fecha_date",
        F.lit(F4_CODE).alias("tipo_alerta"),
        F.format_string(F4_DETAIL, F.col("tipo_examen_norm"), F.date_format("fecha_date", "yyyy-MM-dd")).alias(
            "detalle"
        ),
        F.lit(F4_SEVERITY).alias("severidad"),
    )


def instructor_overload(classes: DataFrame, max_classes: int) -> DataFrame:
    """more than `max_classes` curated classes for one instructor on one day."""
    daily = (
        classes.filter(F.col("instructor_norm").isNotNull())
        .groupBy("instructor_norm", "fecha_date")
        .agg(F.count(F.lit(1)).alias("clases_dia"))
    )
    return daily.filter(F.col("clases_dia") > max_classes).select(
        "instructor_norm",
        "fecha_date",
        "clases_dia",
        F.lit(None).cast("bigint").alias("ID_ciudadano"),
        F.lit(F5_CODE).alias("tipo_alerta"),
        F.format_string(
            F5_DETAIL, F.col("instructor_norm"), F.col("clases_dia"), F.date_format("fecha_date", "yyyy-MM-dd")
        ).alias("detalle"),
        F.lit(F5_SEVERITY).alias("severidad"),
    )


def alert_hits(f2: DataFrame, f3: DataFrame, f4: DataFrame, f5: DataFrame) -> DataFrame:
    """All rule hits with the columns that order them: F2 by ID, F3 as in the citizen
    dimension, F4 by (ID, type, day), F5 by (instructor, day). Typed even when empty."""

    def hits(found: DataFrame, rule: int, **places: str) -> DataFrame:
        kinds = {"_grp": "int", "_neg_day": "int", "_k1": "bigint", "_k2": "string", "_k3": "date"}
        order = [(F.col(places[c]) if c in places else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return found.select("ID_ciudadano", "tipo_alerta", "detalle", "severidad", F.lit(rule).alias("_rule"), *order)

    return (
        hits(f2, 1, _k1="ID_ciudadano")
        .unionByName(hits(f3, 2, _grp="_grp", _neg_day="_neg_day", _k1="ID_ciudadano"))
        .unionByName(hits(f4, 3, _k1="ID_ciudadano", _k2="tipo_examen_norm", _k3="fecha_date"))
        .unionByName(hits(f5, 4, _k2="instructor_norm", _k3="fecha_date"))
    )


def fraud_alerts(hits: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """All rule hits keyed 1..N in their order and stamped with the run time."""
    keyed = dense_key(hits, [F.col(c) for c in ("_rule", "_grp", "_neg_day", "_k1", "_k2", "_k3")], "sk_alerta")
    return keyed.select(
        "sk_alerta",
        F.col("ID_ciudadano").cast("bigint").alias("ID_ciudadano"),
        "tipo_alerta",
        "detalle",
        "severidad",
        run_stamp(run_ts).alias("detectado_en"),
    )


def primary_instructors(classes: DataFrame) -> DataFrame:
    """Each citizen's main instructor: the one with most curated classes, ties by name.
    Partial aggregation per (citizen, instructor) keeps a placeholder ID cheap."""
    taught = (
        classes.filter(F.col("instructor_norm").isNotNull())
        .groupBy("ID_ciudadano", "instructor_norm")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = taught.groupBy("ID_ciudadano").agg(
        F.max(F.struct(F.col("_n"), F.lit(0) - F.length("instructor_norm"), F.col("instructor_norm"))).alias("_b")
    )
    return best.select("ID_ciudadano", F.col("_b.instructor_norm").alias("instructor_norm"))


def instructor_pass_rate(classes: DataFrame, exams: DataFrame, min_students: int = 5, rate: float = 0.5) -> DataFrame:
    """possible collusion, an instructor whose students pass fitness exams at a rate
    above `rate` on one exam date, with at least `min_students` students examined.

    Exams carry no instructor, so each exam is linked to its citizen's main instructor:
    one instructor per citizen, so the link never multiplies exam rows.
    """
    linked = exams.join(primary_instructors(classes), "ID_ciudadano")
    daily = linked.groupBy("instructor_norm", "fecha_date").agg(
        F.count(F.lit(1)).alias("examenes"),
        F.count_if(F.col("resultado_aprobado")).alias("aprobados"),
        F.count_distinct("ID_ciudadano").alias("ciudadanos"),
    )
    flagged = daily.withColumn("tasa_aprobacion", F.col("aprobados") / F.col("examenes")).filter(
        (F.col("ciudadanos") >= min_students) & (F.col("tasa_aprobacion") > rate)
    )
    return flagged.select(
        "instructor_norm",
        "fecha_date",
        "examenes",
        "aprobados",
        "ciudadanos",
        "tasa_aprobacion",
        F.lit(None).cast("bigint").alias("ID_ciudadano"),
        F.lit(F1_CODE).alias("tipo_alerta"),
        F.format_string(
            F1_DETAIL, F.col("instructor_norm"), F.col("aprobados"), F.col("examenes"), F.date_format("fecha_date", "yyyy-MM-dd")
        ).alias("detalle"),
        F.lit(F1_SEVERITY).alias("severidad"),
    )
