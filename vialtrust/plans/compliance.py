"""Per-citizen reconciliation of exams, classes and the licence registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.operators.keys import dense_key
from vialtrust.plans.silver import EXAM_TYPES

# Risk tiers: complete and active, complete and inactive, incomplete and active,
# incomplete and inactive.
RISK_LOW, RISK_HIGH, RISK_CRITICAL, RISK_MEDIUM = "BAJO", "ALTO", "CRITICO", "MEDIO"
RISK_TIERS = (RISK_LOW, RISK_MEDIUM, RISK_HIGH, RISK_CRITICAL)
# Substring marking a theory class ('teórica' with its accent does not contain it).
THEORY_MARK = "teoric"


def _has_type(t: str):
    return F.bool_or(F.coalesce(F.col("tipo_examen_norm") == t, F.lit(False)))


def exam_summary(exams: DataFrame) -> DataFrame:
    """Per citizen: exam types taken, pass and fail counts, last date and completeness.
    One failure disqualifies even after a passed retake. Partial aggregation keeps a
    placeholder ID holding many rows cheap."""
    medico, psico, coord = EXAM_TYPES
    agg = exams.groupBy("ID_ciudadano").agg(
        _has_type(medico).alias("examen_medico"),
        _has_type(psico).alias("examen_psicologico"),
        _has_type(coord).alias("examen_coordinacion"),
        F.count(F.lit(1)).alias("total_examenes"),
        F.count_if(F.col("resultado_aprobado")).alias("examenes_aprobados"),
        F.count_if(~F.col("resultado_aprobado")).alias("examenes_reprobados"),
        F.max("fecha_date").alias("ultimo_examen_fecha"),
    )
    types_done = F.col("examen_medico") & F.col("examen_psicologico") & F.col("examen_coordinacion")
    all_passed = (F.col("examenes_reprobados") == 0) & (F.col("examenes_aprobados") > 0)
    return (
        agg.withColumn("crc_tipos_completos", types_done)
        .withColumn("crc_todos_aprobados", all_passed)
        .withColumn("crc_completo", F.col("crc_tipos_completos") & F.col("crc_todos_aprobados"))
    )


def class_summary(classes: DataFrame) -> DataFrame:
    """Per citizen: theory and practice counts, total hours, last date and completeness
    (one theory and one practice class; no minimum of hours)."""
    agg = classes.groupBy("ID_ciudadano").agg(
        F.count_if(F.coalesce(F.col("clase_norm").contains(THEORY_MARK), F.lit(False))).alias("clases_teoricas"),
        F.count_if(F.col("es_practica")).alias("clases_practicas"),
        F.coalesce(F.sum("horas"), F.lit(0)).cast("long").alias("total_horas_cea"),
        F.max("fecha_date").alias("ultima_clase_fecha"),
    )
    return agg.withColumn("cea_completo", (F.col("clases_teoricas") > 0) & (F.col("clases_practicas") > 0))


COMPLIANCE_COLUMNS = (
    "sk_ciudadano", "ID_ciudadano", "examen_medico", "examen_psicologico", "examen_coordinacion",
    "total_examenes", "examenes_aprobados", "examenes_reprobados", "ultimo_examen_fecha",
    "crc_tipos_completos", "crc_todos_aprobados", "crc_completo", "clases_teoricas",
    "clases_practicas", "total_horas_cea", "ultima_clase_fecha", "cea_completo",
    "estado_licencia_norm", "licencia_activa", "dias_desde_actualizacion", "proceso_completo",
    "inconsistencia_runt", "nivel_riesgo",
)


def risk_tier(complete, active):
    return (
        F.when(complete & active, F.lit(RISK_LOW))
        .when(complete, F.lit(RISK_HIGH))
        .when(active, F.lit(RISK_CRITICAL))
        .otherwise(F.lit(RISK_MEDIUM))
    )


def citizen_status(exams_sum: DataFrame, classes_sum: DataFrame, licenses: DataFrame) -> DataFrame:
    """The compliance table without its key, built from the per-citizen summaries alone.

    `_grp` and `_neg_day` give, with the ID, the order of the citizen dimension: citizens
    with a class by ID, then with an exam but no class by ID, then licence-only by update
    date descending and ID. So the curated tables are each scanned once, by their summary.
    """
    lic = licenses.select(
        "ID_ciudadano", "estado_licencia_norm", "licencia_activa", "dias_desde_actualizacion", "fecha_actualizacion_date"
    )
    spine = (
        classes_sum.withColumn("_has_class", F.lit(True))
        .join(exams_sum.withColumn("_has_exam", F.lit(True)), "ID_ciudadano", "full")
        .join(lic, "ID_ciudadano", "full")
    )
    grp = F.when(F.col("_has_class"), 1).when(F.col("_has_exam"), 2).otherwise(3)
    neg_day = F.when(grp == 3, -F.datediff(F.col("fecha_actualizacion_date"), F.lit("1970-01-01").cast("date")))
    crc, cea = (F.coalesce(F.col(c), F.lit(False)) for c in ("crc_completo", "cea_completo"))
    active = F.coalesce(F.col("licencia_activa"), F.lit(False))
    complete = F.col("crc_completo") & F.col("cea_completo")
    return (
        spine.withColumn("_grp", grp)
        .withColumn("_neg_day", neg_day)
        .withColumn("crc_completo", crc)
        .withColumn("cea_completo", cea)
        .withColumn("proceso_completo", complete)
        .withColumn("inconsistencia_runt", complete != active)
        .withColumn("nivel_riesgo", risk_tier(complete, active))
        .select("_grp", "_neg_day", *(c for c in COMPLIANCE_COLUMNS if c != "sk_ciudadano"))
    )


def compliance(status: DataFrame) -> DataFrame:
    """One row per citizen: exam, class and licence status, completion, registry
    inconsistency and risk tier, keyed like the citizen dimension."""
    keyed = dense_key(status, [F.col("_grp"), F.col("_neg_day"), F.col("ID_ciudadano")], "sk_ciudadano")
    return keyed.select(*COMPLIANCE_COLUMNS)


def risk_distribution(comp: DataFrame) -> DataFrame:
    """Citizens per risk tier."""
    return comp.groupBy("nivel_riesgo").agg(F.count(F.lit(1)).alias("ciudadanos"))


def registry_inconsistencies(comp: DataFrame) -> DataFrame:
    """Citizens whose licence status disagrees with their training."""
    return comp.filter(F.col("inconsistencia_runt")).select(
        "ID_ciudadano", "proceso_completo", "licencia_activa", "estado_licencia_norm", "nivel_riesgo"
    )


def citizen_feed_coverage(dim_cit: DataFrame, classes: DataFrame, exams: DataFrame, licenses: DataFrame) -> DataFrame:
    """Citizens per combination of presence in the class, exam and licence feeds."""

    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select("ID_ciudadano").distinct().withColumn(flag, F.lit(True))

    joined = (
        dim_cit.select("ID_ciudadano")
        .join(present(classes, "con_clases"), "ID_ciudadano", "left")
        .join(present(exams, "con_examenes"), "ID_ciudadano", "left")
        .join(present(licenses, "con_licencia"), "ID_ciudadano", "left")
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("con_clases", "con_examenes", "con_licencia")]
    return joined.select(*flags).groupBy("con_clases", "con_examenes", "con_licencia").agg(
        F.count(F.lit(1)).alias("ciudadanos")
    )
