"""Compliance over time: the trend by month, licences that came before training, and
citizens whose risk tier changed since an earlier state of the data.

Each needs many past states of every citizen. None is computed state by state: the days on
which a citizen's training became complete, or was lost, say it for all dates at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.plans.compliance import RISK_TIERS, THEORY_MARK, risk_tier
from vialtrust.plans.silver import ACTIVE_STATUS, EXAM_TYPES, PRACTICE_KINDS


def _first(condition: Column, name: str) -> Column:
    return F.min(F.when(condition, F.col("fecha_date"))).alias(name)


def _all_since(*days: str) -> Column:
    """The last of several days, null while one of them is missing."""
    known = F.lit(True)
    for day in days:
        known = known & F.col(day).isNotNull()
    return F.when(known, F.greatest(*days))


def training_days(classes: DataFrame, exams: DataFrame) -> DataFrame:
    """Per citizen: the first day on record, the days since when classes (`cea_desde`) and
    exam types (`crc_desde`) are complete, and the first failed exam (`reprobado_en`), which
    ends completion for good. `classes` may hold repeated and superseded rows; they don't
    change a first day."""
    taught = classes.groupBy("ID_ciudadano").agg(
        F.min("fecha_date").alias("_class"),
        _first(F.col("clase_norm").contains(THEORY_MARK), "_theory"),
        _first(F.col("clase_norm").isin(*PRACTICE_KINDS), "_practice"),
    )
    examined = exams.groupBy("ID_ciudadano").agg(
        F.min("fecha_date").alias("_exam"),
        *[_first(F.col("tipo_examen_norm") == kind, f"_{kind}") for kind in EXAM_TYPES],
        _first(~F.col("resultado_aprobado"), "reprobado_en"),
    )
    return taught.join(examined, "ID_ciudadano", "full").select(
        "ID_ciudadano",
        F.least("_class", "_exam").alias("primer_dia"),
        _all_since("_theory", "_practice").alias("cea_desde"),
        _all_since(*[f"_{kind}" for kind in EXAM_TYPES]).alias("crc_desde"),
        "reprobado_en",
    )


def _active() -> Column:
    return F.coalesce(F.col("estado_licencia_norm") == ACTIVE_STATUS, F.lit(False))


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def compliance_trend(classes: DataFrame, exams: DataFrame, license_days: DataFrame) -> DataFrame:
    """Citizens in each risk tier at the end of every month that has a class, exam or licence
    update. `license_days` has one licence row per citizen and day.

    A citizen enters a tier with +1 and leaves it with -1 in the month of the change. The
    changes are summed by month and tier and then added up over the months.
    """
    days = training_days(classes, exams)
    done, lost = _month(_all_since("cea_desde", "crc_desde")), _month("reprobado_en")
    no_flag = F.lit(None).cast("boolean")

    def point(month: Column, complete: Column) -> Column:
        return F.struct(month.alias("mes"), complete.alias("completo"))

    steps = F.array(
        point(_month("primer_dia"), no_flag),
        F.when(done.isNotNull() & (lost.isNull() | (done < lost)), point(done, F.lit(True))),
        F.when(lost.isNotNull(), point(lost, F.lit(False))),
    )
    trained = days.select("ID_ciudadano", F.explode(F.array_compact(steps)).alias("_s")).select("ID_ciudadano", "_s.*", no_flag.alias("activa"))
    licensed = license_days.groupBy("ID_ciudadano", _month("fecha_actualizacion_date").alias("mes")).agg(
        F.max_by(_active(), "fecha_actualizacion_date").alias("activa")
    )
    points = trained.unionByName(licensed.withColumn("completo", no_flag)).groupBy("ID_ciudadano", "mes").agg(
        F.max("completo").alias("completo"), F.max("activa").alias("activa")
    )
    by_month = Window.partitionBy("ID_ciudadano").orderBy("mes")
    complete, active = (F.coalesce(F.last(c, ignorenulls=True).over(by_month), F.lit(False)) for c in ("completo", "activa"))
    tiers = points.select("ID_ciudadano", "mes", risk_tier(complete, active).alias("_now"))
    moves = tiers.withColumn("_before", F.lag("_now").over(by_month)).filter(~F.col("_now").eqNullSafe(F.col("_before")))

    def move(tier: str, by: int) -> Column:
        return F.struct(F.col(tier).alias("nivel_riesgo"), F.lit(by).alias("_by"))

    moved = moves.select("mes", F.explode(F.array(move("_now", 1), move("_before", -1))).alias("_m")).select("mes", "_m.*")
    changes = moved.groupBy("mes", "nivel_riesgo").agg(F.sum("_by").alias("_by"))
    seen = classes.select(_month("fecha_date").alias("mes")).union(exams.select(_month("fecha_date")))
    months = seen.union(license_days.select(_month("fecha_actualizacion_date"))).distinct()
    calendar = months.select("mes", F.explode(F.array(*map(F.lit, RISK_TIERS))).alias("nivel_riesgo"))
    so_far = Window.partitionBy("nivel_riesgo").orderBy("mes")
    totals = calendar.join(changes, ["mes", "nivel_riesgo"], "left").select(
        "mes", "nivel_riesgo", F.coalesce(F.sum("_by").over(so_far), F.lit(0)).alias("ciudadanos")
    )
    return totals.filter(F.col("ciudadanos") > 0)


def license_before_training(classes: DataFrame, exams: DataFrame, license_days: DataFrame) -> DataFrame:
    """Citizens whose licence first became active while their exams or classes were not
    complete, and whether both are today."""
    activated = license_days.filter(_active()).groupBy("ID_ciudadano").agg(F.min("fecha_actualizacion_date").alias("fecha_activacion"))
    day = F.col("fecha_activacion")
    crc = (F.col("crc_desde") <= day) & (F.col("reprobado_en").isNull() | (F.col("reprobado_en") > day))
    now = _all_since("cea_desde", "crc_desde").isNotNull() & F.col("reprobado_en").isNull()
    judged = activated.join(training_days(classes, exams), "ID_ciudadano", "left").select(
        "ID_ciudadano",
        "fecha_activacion",
        F.coalesce(crc, F.lit(False)).alias("crc_completo"),
        F.coalesce(F.col("cea_desde") <= day, F.lit(False)).alias("cea_completo"),
        now.alias("proceso_completo"),
    )
    return judged.filter(~(F.col("crc_completo") & F.col("cea_completo")))


def risk_tier_changes(classes: DataFrame, exams: DataFrame, licenses: DataFrame, since: dt.datetime) -> DataFrame:
    """Citizens whose risk tier differs from that of the rows loaded before `since`.

    The inputs are normalised rows, repeats included. Each is read once: an aggregate over
    the rows loaded earlier stands beside the one over all rows.
    """
    early = F.col("_ingested_at") < F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    arrival = F.struct("_ingested_at", "_row_seq")
    states = {"ahora": F.lit(True), "antes": early}

    def any_of(condition: Column, state: str) -> Column:
        return F.coalesce(F.bool_or(F.coalesce(condition, F.lit(False)) & states[state]), F.lit(False))

    kind = F.col("clase_norm")
    taught = classes.groupBy("ID_ciudadano").agg(
        F.bool_or(early).alias("_class_antes"),
        *[any_of(kind.contains(THEORY_MARK), s).alias(f"_theory_{s}") for s in states],
        *[any_of(kind.isin(*PRACTICE_KINDS), s).alias(f"_practice_{s}") for s in states],
    )
    latest = exams.groupBy("ID_ciudadano", "tipo_examen_norm", "fecha_date").agg(
        *[F.max_by("resultado_aprobado", F.when(use, arrival)).alias(f"_pass_{s}") for s, use in states.items()]
    )
    examined = latest.groupBy("ID_ciudadano").agg(
        F.bool_or(F.col("_pass_antes").isNotNull()).alias("_exam_antes"),
        *[
            F.coalesce(F.bool_or((F.col("tipo_examen_norm") == k) & F.col(f"_pass_{s}").isNotNull()), F.lit(False)).alias(f"_{k}_{s}")
            for s in states for k in EXAM_TYPES
        ],
        *[F.coalesce(F.bool_or(~F.col(f"_pass_{s}")), F.lit(False)).alias(f"_failed_{s}") for s in states],
    )
    order = F.struct("fecha_actualizacion_date", "_ingested_at", "_row_seq")
    licensed = licenses.groupBy("ID_ciudadano").agg(
        *[F.max_by(_active(), F.when(use, order)).alias(f"_active_{s}") for s, use in states.items()]
    )
    joined = taught.join(examined, "ID_ciudadano", "full").join(licensed, "ID_ciudadano", "full")

    def tier(state: str) -> Column:
        def flag(name: str) -> Column:
            return F.coalesce(F.col(f"_{name}_{state}"), F.lit(False))

        complete = flag("theory") & flag("practice") & ~flag("failed")
        for k in EXAM_TYPES:
            complete = complete & flag(k)
        return risk_tier(complete, flag("active"))

    was_there = F.coalesce("_class_antes", F.lit(False)) | F.coalesce("_exam_antes", F.lit(False)) | F.col("_active_antes").isNotNull()
    both = joined.select("ID_ciudadano", F.when(was_there, tier("antes")).alias("nivel_antes"), tier("ahora").alias("nivel_ahora"))
    return both.filter(~F.col("nivel_antes").eqNullSafe(F.col("nivel_ahora")))
