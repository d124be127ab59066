"""Data-quality metrics of the raw, bronze and curated layers.

Per-value reports group first and evaluate the rule once per distinct value, so the cost
of parsing or normalising grows with the number of distinct spellings, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.config import CLASSES, EXAMS, FEEDS, LICENSES, FeedSpec
from vialtrust.functions import id_number, na_to_null, norm_lower, parse_date, pct, rounded_ratio, title_words, whole_number
from vialtrust.operators.dedup import superseded_rows
from vialtrust.plans.silver import EXAM_TYPES, PASS_RESULTS, latest_first, PRACTICE_KINDS

# Values a normalised category must take to count as known.
KNOWN_CLASS_KINDS = ("teorica", *PRACTICE_KINDS)
KNOWN_EXAM_RESULTS = (*PASS_RESULTS, "reprobado", "reprobada")
KNOWN_LICENSE_STATES = ("activa", "suspendida", "cancelada")
# Plausible hours of one class.
HOURS_MIN, HOURS_MAX = 1, 6


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row frames, without a join: stack them (missing
    columns as null) and keep each column's non-null value."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def class_metrics(classes: DataFrame, dropped_dates: DataFrame) -> DataFrame:
    """Rows, citizens, null and dropped dates, practice share and mean hours of curated
    classes. `dropped_dates` is the one-row count of unparseable dates."""
    agg = classes.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count_distinct("ID_ciudadano").alias("ciudadanos_unicos"),
        F.count_if(F.col("fecha_date").isNull()).alias("nulos_fecha"),
        F.count_if(F.col("es_practica")).alias("_practica"),
        F.sum("horas").alias("_horas"),
        F.count("horas").alias("_con_horas"),
    )
    both = one_row(agg, dropped_dates.select(F.col("fechas_invalidas").alias("fechas_descartadas")))
    return both.select(
        "total_registros",
        "ciudadanos_unicos",
        "nulos_fecha",
        "fechas_descartadas",
        pct("_practica", "total_registros").alias("pct_practica"),
        rounded_ratio("_horas", "_con_horas").alias("horas_promedio"),
    )


def exam_metrics(exams: DataFrame) -> DataFrame:
    agg = exams.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count_distinct("ID_ciudadano").alias("ciudadanos_unicos"),
        F.count_if(F.col("resultado_aprobado")).alias("_aprobados"),
        F.count_if(~F.coalesce(F.col("tipo_examen_norm").isin(*EXAM_TYPES), F.lit(False))).alias("tipos_invalidos"),
    )
    return agg.select(
        "total_registros", "ciudadanos_unicos", pct("_aprobados", "total_registros").alias("pct_aprobados"), "tipos_invalidos"
    )


def license_metrics(licenses: DataFrame) -> DataFrame:
    agg = licenses.agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.count_distinct("ID_ciudadano").alias("ciudadanos_unicos"),
        F.count_if(F.col("licencia_activa")).alias("_activas"),
    )
    return agg.select("total_registros", "ciudadanos_unicos", pct("_activas", "total_registros").alias("pct_licencias_activas"))


def value_counts(exams: DataFrame, licenses: DataFrame) -> DataFrame:
    """Frequencies of normalised exam types and licence states; nulls are not counted."""

    def freq(df: DataFrame, table: str, column: str) -> DataFrame:
        return (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("valor"))
            .agg(F.count(F.lit(1)).alias("filas"))
            .select(F.lit(table).alias("tabla"), F.lit(column).alias("columna"), "valor", "filas")
        )

    return freq(exams, "crc_curated", "tipo_examen_norm").unionByName(freq(licenses, "runt_curated", "estado_licencia_norm"))


def domain_violations(exams: DataFrame) -> DataFrame:
    """Curated exam rows per type outside the allowed set (null is its own row)."""
    return (
        exams.filter(~F.coalesce(F.col("tipo_examen_norm").isin(*EXAM_TYPES), F.lit(False)))
        .groupBy("tipo_examen_norm")
        .agg(F.count(F.lit(1)).alias("filas"))
    )


def invalid_dates(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Bronze rows and rows whose date fails to parse, one row per feed even when empty."""
    return _union(
        [
            bronze_by_feed[spec.name]
            .agg(
                F.count(F.lit(1)).alias("filas"),
                F.count_if(parse_date(spec.date_column).isNull()).alias("fechas_invalidas"),
            )
            .select(F.lit(spec.name).alias("_source"), "filas", "fechas_invalidas")
            for spec in FEEDS
        ]
    )


def parse_dates(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """How each distinct raw date string parses; counted over the three bronze feeds."""
    raw = _union([bronze_by_feed[s.name].select(F.col(s.date_column).alias("valor_crudo")) for s in FEEDS])
    counts = raw.filter(F.col("valor_crudo").isNotNull()).groupBy("valor_crudo").agg(F.count(F.lit(1)).alias("filas"))
    return counts.select("valor_crudo", parse_date("valor_crudo").alias("fecha_date"), "filas")


def hours_cast(raw_classes: DataFrame) -> DataFrame:
    """How each distinct raw hours value is typed at ingest."""
    counts = raw_classes.groupBy(na_to_null("horas").alias("horas_crudo")).agg(F.count(F.lit(1)).alias("filas"))
    return counts.select("horas_crudo", whole_number("horas_crudo").alias("horas"), "filas")


def id_validation(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw ID per feed, valid or not, with its number and row count."""
    parts = []
    for spec in FEEDS:
        counts = (
            raw_by_feed[spec.name]
            .groupBy(na_to_null("ID_ciudadano").alias("id_crudo"))
            .agg(F.count(F.lit(1)).alias("filas"))
        )
        parts.append(
            counts.select(
                F.lit(spec.name).alias("_source"),
                "id_crudo",
                id_number("id_crudo").isNotNull().alias("valido"),
                id_number("id_crudo").alias("ID_ciudadano"),
                "filas",
            )
        )
    return _union(parts)


def id_variant_groups(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Numeric IDs written in two or more raw spellings across the feeds."""
    spellings = _union(
        [raw_by_feed[s.name].select(na_to_null("ID_ciudadano").alias("_raw")) for s in FEEDS]
    ).groupBy("_raw").agg(F.count(F.lit(1)).alias("_n"))
    valid = spellings.withColumn("ID_ciudadano", id_number("_raw")).filter(F.col("ID_ciudadano").isNotNull())
    return (
        valid.groupBy("ID_ciudadano")
        .agg(F.count(F.lit(1)).alias("variantes"), F.sum("_n").alias("filas"))
        .filter(F.col("variantes") >= 2)
    )


def normalize_instructor(bronze_classes: DataFrame) -> DataFrame:
    """Each distinct raw instructor spelling with its normalised name."""
    counts = (
        bronze_classes.filter(F.col("instructor").isNotNull())
        .groupBy(F.col("instructor").alias("instructor_crudo"))
        .agg(F.count(F.lit(1)).alias("filas"))
    )
    return counts.select("instructor_crudo", title_words("instructor_crudo").alias("instructor_norm"), "filas")


def dedup_latest(normalized_classes: DataFrame) -> DataFrame:
    """Class rows superseded by a later delivery for the same (citizen, kind, day)."""
    losers = superseded_rows(
        normalized_classes, ["ID_ciudadano", "clase_norm", "fecha_date"], latest_first(), "_row_seq_ganador", "_row_seq"
    )
    return losers.select("_row_seq", "_row_seq_ganador", "ID_ciudadano", "clase_norm", "fecha_date")


def heavy_citizens(classes: DataFrame, min_classes: int) -> DataFrame:
    """Citizen IDs with more than `min_classes` curated classes, such as placeholders."""
    return (
        classes.groupBy("ID_ciudadano")
        .agg(
            F.count(F.lit(1)).alias("clases"),
            F.count_distinct("fecha_date").alias("dias"),
            F.count_distinct("instructor_norm").alias("instructores"),
        )
        .filter(F.col("clases") > min_classes)
    )


def late_arrivals(bronze_by_feed: dict[str, DataFrame], late_days: int) -> DataFrame:
    """Rows landed more than `late_days` after their business date, per feed and load month."""
    parts = []
    for spec in FEEDS:
        b = bronze_by_feed[spec.name].select(
            "_ingested_at", parse_date(spec.date_column).alias("_d")
        ).filter(F.col("_d").isNotNull())
        delay = F.datediff(F.to_date("_ingested_at"), F.col("_d"))
        parts.append(
            b.groupBy(F.trunc(F.to_date("_ingested_at"), "month").alias("mes_carga"))
            .agg(
                F.count(F.lit(1)).alias("filas"),
                F.count_if(delay > late_days).alias("tardias"),
                F.max(delay).cast("int").alias("max_retraso_dias"),
            )
            .select(F.lit(spec.name).alias("_source"), "mes_carga", "filas", "tardias", "max_retraso_dias")
        )
    return _union(parts)


def _contract_rules(spec: FeedSpec) -> dict:
    """Named row checks over bronze rows of a feed; a null value fails every check."""
    date_ok = parse_date(spec.date_column).isNotNull()
    if spec.name == CLASSES.name:
        return {
            "fecha_valida": date_ok,
            "valor_conocido": norm_lower("clase").isin(*KNOWN_CLASS_KINDS),
            "horas_en_rango": F.col("horas").between(HOURS_MIN, HOURS_MAX),
        }
    if spec.name == EXAMS.name:
        return {
            "fecha_valida": date_ok,
            "valor_conocido": norm_lower("tipo_examen").isin(*EXAM_TYPES),
            "resultado_conocido": norm_lower("resultado").isin(*KNOWN_EXAM_RESULTS),
        }
    return {"fecha_valida": date_ok, "valor_conocido": norm_lower("estado_licencia").isin(*KNOWN_LICENSE_STATES)}


def data_contract_checks(raw_by_feed: dict[str, DataFrame], bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and rows breaking each named rule, one aggregate pass per layer and feed."""
    parts = []
    for spec in (CLASSES, EXAMS, LICENSES):
        ids = raw_by_feed[spec.name].agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_if(id_number(na_to_null("ID_ciudadano")).isNull()).alias("violaciones"),
        )
        parts.append(ids.select(F.lit(spec.name).alias("_source"), F.lit("id_valido").alias("regla"), "filas", "violaciones"))
        rules = _contract_rules(spec)
        agg = bronze_by_feed[spec.name].agg(
            F.count(F.lit(1)).alias("filas"),
            *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
        )
        stacked = agg.select(
            "filas",
            F.explode(F.array(*[F.struct(F.lit(n).alias("regla"), F.col(n).alias("violaciones")) for n in rules])).alias("_r"),
        )
        parts.append(stacked.select(F.lit(spec.name).alias("_source"), "_r.regla", "filas", "_r.violaciones"))
    return _union(parts)


def change_detection(fingerprinted_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per delivery, rows whose fingerprint is new to the feed versus already seen earlier.

    A delivery's distinct fingerprints are compared with each fingerprint's first landing
    time; grouping is by fingerprint, which spreads evenly however large a delivery is.
    """
    rows = _union(list(fingerprinted_by_feed.values()))
    delivery = ["_source", "_source_file", "_ingested_at"]
    per_delivery = rows.groupBy(*delivery).agg(F.count(F.lit(1)).alias("filas"))
    distinct_hashes = rows.select(*delivery, "_row_hash").distinct()
    first_seen = rows.groupBy("_source", "_row_hash").agg(F.min("_ingested_at").alias("_first"))
    new = (
        distinct_hashes.join(first_seen, ["_source", "_row_hash"])
        .groupBy(*delivery)
        .agg(F.count_if(F.col("_first") == F.col("_ingested_at")).alias("nuevas"))
    )
    return per_delivery.join(new, delivery).select(
        *delivery, "filas", "nuevas", (F.col("filas") - F.col("nuevas")).alias("vistas")
    )


def quality_report(dups: DataFrame, nulls: DataFrame, numeric: DataFrame) -> DataFrame:
    """One long table of named metrics from the three profiles; null metrics are kept."""
    no_col = F.lit(None).cast("string")

    def metrics(df: DataFrame, names: list[str], column) -> DataFrame:
        return df.select(
            "tabla",
            column.alias("columna"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("metrica"), F.col(n).cast("double").alias("valor")) for n in names])).alias("_m"),
        ).select("tabla", "_m.metrica", "columna", "_m.valor")

    mean_nulls = nulls.groupBy("tabla").agg(F.round(F.avg("pct_nulos"), 2).alias("pct_nulos_medio"))
    return _union(
        [
            metrics(dups, ["filas", "duplicados", "pct_duplicados"], no_col),
            metrics(nulls, ["nulos", "pct_nulos"], F.col("columna")),
            metrics(mean_nulls, ["pct_nulos_medio"], no_col),
            metrics(numeric, ["n", "media", "desviacion", "minimo", "p25", "p50", "p75", "maximo"], F.col("columna")),
        ]
    )
