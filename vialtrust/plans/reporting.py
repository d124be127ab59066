"""Headline KPIs, management summaries, dashboard measures and star-schema slices.

One-row reports over two tables are computed in a single aggregate over their union
(a tag column says which table a row came from), so no join of one-row results is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.functions import pct, ratio
from vialtrust.plans.compliance import RISK_CRITICAL, RISK_HIGH, RISK_LOW, RISK_MEDIUM, THEORY_MARK
from vialtrust.plans.gold import run_stamp

SEVERITY_HIGH, SEVERITY_CRITICAL = "ALTA", "CRITICA"

# Folder name of the compliance CSV export and of the alert CSV export.
EXPORT_COMPLIANCE_NAME = "exports/dataset_cumplimiento"
EXPORT_ALERTS_NAME = "exports/alertas_fraude"
# Compliance columns kept in the CSV export, in order.
EXPORT_COMPLIANCE_COLUMNS = (
    "sk_ciudadano", "ID_ciudadano", "examen_medico", "examen_psicologico", "examen_coordinacion",
    "total_examenes", "examenes_aprobados", "examenes_reprobados", "ultimo_examen_fecha", "crc_completo",
    "clases_teoricas", "clases_practicas", "total_horas_cea", "ultima_clase_fecha", "cea_completo",
    "estado_licencia_norm", "licencia_activa", "dias_desde_actualizacion", "proceso_completo",
    "inconsistencia_runt", "nivel_riesgo",
)


def _tagged_union(comp: DataFrame, alerts: DataFrame) -> DataFrame:
    flags = ["proceso_completo", "crc_completo", "cea_completo", "inconsistencia_runt"]
    c = comp.select(
        F.lit(True).alias("_is_citizen"), *flags, "nivel_riesgo", F.lit(None).cast("string").alias("severidad")
    )
    a = alerts.select(
        F.lit(False).alias("_is_citizen"),
        *[F.lit(None).cast("boolean").alias(f) for f in flags],
        F.lit(None).cast("string").alias("nivel_riesgo"),
        "severidad",
    )
    return c.unionByName(a)


def kpis(comp: DataFrame, alerts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Headline KPIs as one row; percentages are over all citizens, null when none."""
    u = _tagged_union(comp, alerts)
    cit = F.col("_is_citizen")
    agg = u.agg(
        F.count_if(cit).alias("total_ciudadanos"),
        F.count_if(cit & F.col("proceso_completo")).alias("_proceso"),
        F.count_if(cit & F.col("crc_completo")).alias("_crc"),
        F.count_if(cit & F.col("cea_completo")).alias("_cea"),
        F.count_if(cit & F.col("inconsistencia_runt")).alias("ciudadanos_inconsistencia_runt"),
        F.count_if(F.col("nivel_riesgo") == RISK_CRITICAL).alias("riesgo_critico"),
        F.count_if(F.col("nivel_riesgo") == RISK_HIGH).alias("riesgo_alto"),
        F.count_if(F.col("nivel_riesgo") == RISK_MEDIUM).alias("riesgo_medio"),
        F.count_if(F.col("nivel_riesgo") == RISK_LOW).alias("riesgo_bajo"),
        F.count_if(~cit).alias("total_alertas_fraude"),
        F.count_if(~cit & (F.col("severidad") == SEVERITY_CRITICAL)).alias("alertas_criticas"),
    )
    return agg.select(
        "total_ciudadanos",
        pct("_proceso", "total_ciudadanos").alias("pct_proceso_completo"),
        pct("_crc", "total_ciudadanos").alias("pct_crc_completo"),
        pct("_cea", "total_ciudadanos").alias("pct_cea_completo"),
        "ciudadanos_inconsistencia_runt",
        pct("ciudadanos_inconsistencia_runt", "total_ciudadanos").alias("pct_inconsistencia_runt"),
        "riesgo_critico",
        "riesgo_alto",
        "riesgo_medio",
        "riesgo_bajo",
        "total_alertas_fraude",
        "alertas_criticas",
        run_stamp(run_ts).alias("calculado_en"),
    )


def executive_summary(k: DataFrame, run_ts: dt.datetime, dataset_path: str) -> DataFrame:
    """KPIs renamed for management, with a nested risk distribution."""
    return k.select(
        run_stamp(run_ts).alias("generado_en"),
        "total_ciudadanos",
        "pct_proceso_completo",
        "pct_crc_completo",
        "pct_cea_completo",
        F.col("ciudadanos_inconsistencia_runt").alias("inconsistencias_runt"),
        "pct_inconsistencia_runt",
        F.col("total_alertas_fraude").alias("alertas_fraude_total"),
        "alertas_criticas",
        F.struct(
            F.col("riesgo_bajo").alias("BAJO"),
            F.col("riesgo_medio").alias("MEDIO"),
            F.col("riesgo_alto").alias("ALTO"),
            F.col("riesgo_critico").alias("CRITICO"),
        ).alias("distribucion_riesgo"),
        F.lit(dataset_path).alias("dataset_path"),
    )


def export_compliance(comp: DataFrame) -> DataFrame:
    """The compliance table with its 21 exported columns."""
    return comp.select(*[c for c in EXPORT_COMPLIANCE_COLUMNS if c in comp.columns])


def measures_general(comp: DataFrame) -> DataFrame:
    agg = comp.agg(
        F.count(F.lit(1)).alias("ciudadanos"),
        F.count_if(F.col("proceso_completo")).alias("completos"),
        F.count_if(F.col("nivel_riesgo") == RISK_LOW).alias("riesgo_bajo"),
        F.count_if(F.col("nivel_riesgo") == RISK_MEDIUM).alias("riesgo_medio"),
        F.count_if(F.col("nivel_riesgo") == RISK_HIGH).alias("riesgo_alto"),
        F.count_if(F.col("nivel_riesgo") == RISK_CRITICAL).alias("riesgo_critico"),
    )
    return agg.select(
        "ciudadanos", "completos", ratio("completos", "ciudadanos").alias("ratio_completos"),
        "riesgo_bajo", "riesgo_medio", "riesgo_alto", "riesgo_critico",
    )


def _citizens_and_facts(comp: DataFrame, flag: str, fact: DataFrame, fact_cols: dict) -> DataFrame:
    c = comp.select(F.lit(True).alias("_is_citizen"), F.col(flag).alias("_flag"),
                    *[F.lit(None).cast(t).alias(n) for n, t in fact_cols.items()])
    f = fact.select(F.lit(False).alias("_is_citizen"), F.lit(None).cast("boolean").alias("_flag"),
                    *[F.col(n).cast(t).alias(n) for n, t in fact_cols.items()])
    return c.unionByName(f)


def measures_exams(comp: DataFrame, fact_ex: DataFrame) -> DataFrame:
    u = _citizens_and_facts(comp, "crc_completo", fact_ex, {"resultado_aprobado": "boolean"})
    cit = F.col("_is_citizen")
    agg = u.agg(
        F.count_if(cit).alias("_n"),
        F.count_if(cit & F.col("_flag")).alias("crc_completos"),
        F.count_if(~cit).alias("examenes"),
        F.count_if(~cit & F.col("resultado_aprobado")).alias("aprobados"),
    )
    return agg.select(
        "crc_completos", ratio("crc_completos", "_n").alias("ratio_crc_completos"), "examenes", "aprobados",
        ratio("aprobados", "examenes").alias("ratio_aprobados"),
    )


def measures_classes(comp: DataFrame, fact_cl: DataFrame) -> DataFrame:
    u = _citizens_and_facts(comp, "cea_completo", fact_cl, {"horas": "bigint", "es_practica": "boolean", "clase_norm": "string"})
    cit = F.col("_is_citizen")
    agg = u.agg(
        F.count_if(cit).alias("_n"),
        F.count_if(cit & F.col("_flag")).alias("cea_completos"),
        F.count_if(~cit).alias("clases"),
        F.coalesce(F.sum("horas"), F.lit(0)).cast("long").alias("horas"),
        F.count_if(~cit & F.col("es_practica")).alias("practicas"),
        F.count_if(~cit & F.coalesce(F.col("clase_norm").contains(THEORY_MARK), F.lit(False))).alias("teoricas"),
    )
    return agg.select(
        "cea_completos", ratio("cea_completos", "_n").alias("ratio_cea_completos"), "clases", "horas", "practicas", "teoricas"
    )


def measures_licenses(comp: DataFrame, dim_lic: DataFrame) -> DataFrame:
    u = _citizens_and_facts(comp, "inconsistencia_runt", dim_lic, {"licencia_activa": "boolean", "dias_desde_actualizacion": "int"})
    cit = F.col("_is_citizen")
    agg = u.agg(
        F.count_if(cit).alias("_n"),
        F.count_if(cit & F.col("_flag")).alias("inconsistencias"),
        F.count_if(~cit & F.col("licencia_activa")).alias("licencias_activas"),
        F.avg("dias_desde_actualizacion").alias("dias_promedio"),
    )
    return agg.select(
        "inconsistencias", ratio("inconsistencias", "_n").alias("ratio_inconsistencias"), "licencias_activas",
        F.col("dias_promedio").cast("double").alias("dias_promedio"),
    )


def measures_fraud(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count(F.lit(1)).alias("alertas"),
        F.count_if(F.col("severidad") == SEVERITY_HIGH).alias("alertas_altas"),
        F.count_if(F.col("severidad") == SEVERITY_CRITICAL).alias("alertas_criticas"),
    )


def star_slice_calendar(fact_cl: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Class facts by (year, quarter, month) through the date dimension."""
    j = fact_cl.join(dim_dt.select("sk_fecha", "anio", "trimestre", "mes", "es_fin_semana"), "sk_fecha")
    return j.groupBy("anio", "trimestre", "mes").agg(
        F.count(F.lit(1)).alias("clases"),
        F.coalesce(F.sum("horas"), F.lit(0)).cast("long").alias("horas"),
        F.count_if(F.col("es_practica")).alias("practicas"),
        F.count_if(F.col("es_fin_semana")).alias("fin_semana"),
        F.count_distinct("sk_ciudadano").alias("ciudadanos"),
    )


def star_slice_instructor(fact_cl: DataFrame, dim_ins: DataFrame) -> DataFrame:
    """Class facts by instructor: classes, hours, students, active days, busiest day.
    Per-(instructor, day) partial counts come first, so a busy instructor costs one row per day."""
    j = fact_cl.filter(F.col("sk_instructor").isNotNull()).join(dim_ins, "sk_instructor")
    per_day = j.groupBy("sk_instructor", "instructor_norm", "fecha_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("horas").alias("_h")
    )
    days = per_day.groupBy("sk_instructor", "instructor_norm").agg(
        F.sum("_n").alias("clases"),
        F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("horas"),
        F.count(F.lit(1)).alias("dias"),
        F.max("_n").alias("max_clases_dia"),
    )
    students = j.groupBy("sk_instructor").agg(F.count_distinct("sk_ciudadano").alias("ciudadanos"))
    return days.join(students, "sk_instructor").select(
        "instructor_norm", "sk_instructor", "clases", "horas", "ciudadanos", "dias", "max_clases_dia"
    )


def exam_slice_monthly(fact_ex: DataFrame, dim_dt: DataFrame) -> DataFrame:
    j = fact_ex.join(dim_dt.select("sk_fecha", "anio", "mes"), "sk_fecha")
    agg = j.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("examenes"),
        F.count_if(F.col("resultado_aprobado")).alias("aprobados"),
        F.count_distinct("sk_ciudadano").alias("ciudadanos"),
    )
    return agg.withColumn("ratio_aprobados", ratio("aprobados", "examenes"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("tipo_alerta", "severidad").agg(
        F.count(F.lit(1)).alias("alertas"), F.count_distinct("ID_ciudadano").alias("ciudadanos")
    )


def alert_timeline_weekly(
    f2: DataFrame, f3: DataFrame, f4: DataFrame, f5: DataFrame, classes_sum: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Alerts per week (Monday) and severity, dated by the business event behind each."""
    events = (
        f2.join(classes_sum.select("ID_ciudadano", F.col("ultima_clase_fecha").alias("_d")), "ID_ciudadano", "left")
        .select("ID_ciudadano", "severidad", "_d")
        .unionByName(
            f3.join(licenses.select("ID_ciudadano", F.col("fecha_actualizacion_date").alias("_d")), "ID_ciudadano", "left")
            .select("ID_ciudadano", "severidad", "_d")
        )
        .unionByName(f4.select("ID_ciudadano", "severidad", F.col("fecha_date").alias("_d")))
        .unionByName(f5.select("ID_ciudadano", "severidad", F.col("fecha_date").alias("_d")))
    )
    weeks = events.withColumn("semana", F.date_trunc("week", F.col("_d")).cast("date"))
    return weeks.groupBy("semana", "severidad").agg(
        F.count(F.lit(1)).alias("alertas"), F.count_distinct("ID_ciudadano").alias("ciudadanos")
    )

