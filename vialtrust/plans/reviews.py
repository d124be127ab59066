"""Analysts' verdicts, rule precision, and per-citizen anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.functions import id_number, ratio, strip_ws
from vialtrust.operators.quantiles import exact_quantiles
from vialtrust.session import materialize

VERDICT_FRAUD, VERDICT_DISMISSED = "FRAUDE", "DESCARTADO"
# Scale that makes the median absolute deviation consistent with a normal standard deviation.
MAD_SCALE = 1.4826


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """Latest review per citizen (by close time, then review id) and the review count.
    A null verdict on the latest review means the case is pending again. Grouped with a
    partial aggregate, so a citizen reviewed many times costs one row per task."""
    valid = reviews.withColumn("_id", F.when(strip_ws("ID_ciudadano").rlike("^[0-9]+$"), id_number("ID_ciudadano"))).filter(
        F.col("_id").isNotNull()
    )
    latest = valid.groupBy("_id").agg(
        F.max(F.struct("revisado_en", "review_id", "veredicto")).alias("_last"), F.count(F.lit(1)).alias("revisiones")
    )
    return latest.select(
        F.col("_id").alias("ID_ciudadano"),
        F.col("_last.review_id").alias("review_id"),
        F.col("_last.revisado_en").alias("revisado_en"),
        F.col("_last.veredicto").alias("veredicto"),
        "revisiones",
    )


def alert_review_precision(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per rule: alerts, alerts whose citizen has a current verdict, confirmed ones, precision."""
    j = alerts.select("ID_ciudadano", "tipo_alerta").join(
        verdicts.select("ID_ciudadano", "veredicto"), "ID_ciudadano", "left"
    )
    agg = j.groupBy("tipo_alerta").agg(
        F.count(F.lit(1)).alias("alertas"),
        F.count_if(F.col("veredicto").isNotNull()).alias("revisadas"),
        F.count_if(F.col("veredicto") == VERDICT_FRAUD).alias("confirmadas"),
    )
    return agg.withColumn("precision", ratio("confirmadas", "revisadas"))


ANOMALY_FEATURES = ("horas", "clases", "examenes", "reprobados")


def anomaly_features(comp: DataFrame) -> DataFrame:
    z = F.lit(0)
    return comp.select(
        "ID_ciudadano",
        F.coalesce("total_horas_cea", z).cast("double").alias("horas"),
        (F.coalesce("clases_teoricas", z) + F.coalesce("clases_practicas", z)).cast("double").alias("clases"),
        F.coalesce("total_examenes", z).cast("double").alias("examenes"),
        F.coalesce("examenes_reprobados", z).cast("double").alias("reprobados"),
    )


def _long(features: DataFrame, value_of) -> DataFrame:
    return features.select(
        "ID_ciudadano",
        F.explode(F.array(*[F.struct(F.lit(f).alias("_f"), value_of(f).alias("_x")) for f in ANOMALY_FEATURES])).alias("_e"),
    ).select("ID_ciudadano", "_e._f", "_e._x")


def citizen_anomaly_scores(comp: DataFrame) -> DataFrame:
    """Robust z-score per feature, (x - median) / (1.4826 * MAD), and the largest |z|.

    Medians and MADs are exact, from the counted values of `exact_quantiles`. The
    features are scanned several times, so their lineage is cut first."""
    feats = materialize(anomaly_features(comp), "anomaly_features")
    long = _long(feats, lambda f: F.col(f))
    med = exact_quantiles(long, "_f", "_x", [0.5]).select("_f", F.col("q0").alias("_m"))
    dev = long.join(F.broadcast(med), "_f").withColumn("_d", F.abs(F.col("_x") - F.col("_m")))
    mad = exact_quantiles(dev, "_f", "_d", [0.5]).select("_f", F.col("q0").alias("_mad"))
    scored = dev.join(F.broadcast(mad), "_f").withColumn(
        "_z", F.when(F.col("_mad") != 0, (F.col("_x") - F.col("_m")) / (F.lit(MAD_SCALE) * F.col("_mad")))
    )
    wide = scored.groupBy("ID_ciudadano").agg(
        *[F.max(F.when(F.col("_f") == f, F.col("_z"))).alias(f"z_{f}") for f in ANOMALY_FEATURES]
    )
    return wide.withColumn("puntaje", F.greatest(*[F.abs(F.col(f"z_{f}")) for f in ANOMALY_FEATURES]))
