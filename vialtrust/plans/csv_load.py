"""Delivered CSV files loaded into bronze: each line typed, deduplicated over all deliveries
and traceable to the checksum of its file.

The rules are those of the landed feeds (see `bronze`). A line's place in the order of
arrival is its delivery's landing time, then its line number, then its file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.config import CLASSES, EXAMS, FEEDS, LICENSES, FeedSpec
from vialtrust.functions import id_number, norm_lower, parse_date, raw_record, whole_number
from vialtrust.operators.dedup import keep_latest
from vialtrust.plans.bronze import REASON_DUPLICATE, REASON_INVALID_ID
from vialtrust.sources.csv_lines import DELIVERY, RECORD_COLUMNS, complete_deliveries, parsed_lines

REASON_OVERLONG = "Más campos que la cabecera"
LINE = (*DELIVERY, "line_no")
# A remark that any file may carry beside the columns of its feed; it never makes two lines differ.
REMARK = "observaciones"
COMPARED = tuple(c for c in RECORD_COLUMNS if c != REMARK)
LOADED_COLUMNS = (
    *LINE, "_source", "_file_hash", "_row_hash", "ID_ciudadano", "clase", "horas", "instructor", "fecha",
    "tipo_examen", "resultado", "estado_licencia", "fecha_actualizacion", REMARK,
)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Data lines of complete deliveries with their raw fields, fingerprint, numeric ID and,
    where a line is rejected by itself, the reason. Columns that a feed doesn't have are
    null, whatever a file's header says."""
    parsed = parsed_lines(lines)
    fields = []
    for c in COMPARED:
        owners = [spec.name for spec in FEEDS if c in spec.required]
        fields.append(F.when(F.col("_source").isin(*owners), F.col(c)).alias(c))
    record = F.lit(None).cast("string")
    for spec in FEEDS:
        record = F.when(F.col("_source") == spec.name, raw_record(spec.required)).otherwise(record)
    known = parsed.select(*LINE, "_source", *fields, REMARK, "line", "_overlong")
    reason = F.when(F.col("_overlong"), F.lit(REASON_OVERLONG)).when(F.col("_id_num").isNull(), F.lit(REASON_INVALID_ID))
    return (
        known.withColumn("_row_hash", F.md5(record))
        .withColumn("_id_num", id_number("ID_ciudadano"))
        .withColumn("_error_reason", reason)
        .drop("_overlong")
    )


def bronze_lines(tagged: DataFrame, checksums: DataFrame) -> DataFrame:
    """The lines that reach bronze, typed: among equal records of a feed the latest one.

    Only the best copy of each task is shuffled, so a line repeated in very many files
    doesn't gather in one place.
    """
    latest = keep_latest(
        tagged.filter(F.col("_error_reason").isNull()).drop("line", "_error_reason"),
        ["_source", *COMPARED],
        [F.col(c).desc() for c in ("landed_at", "line_no", "file_name")],
    )
    hashes = checksums.select(*DELIVERY, F.col("sha256").alias("_file_hash"))
    typed = latest.join(hashes, list(DELIVERY)).withColumns({"ID_ciudadano": F.col("_id_num"), "horas": whole_number("horas")})
    return typed.select(*LOADED_COLUMNS)


def rejected_lines(tagged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every data line that didn't reach bronze, with the reason and its raw text."""
    lost = tagged.join(bronze.select(*LINE), list(LINE), "left_anti")
    reason = F.coalesce("_error_reason", F.lit(REASON_DUPLICATE))
    return lost.select(*LINE, "_source", "ID_ciudadano", "line", "_row_hash", reason.alias("_error_reason"))


def load_audit(lines: DataFrame, tagged: DataFrame, bronze: DataFrame, checksums: DataFrame) -> DataFrame:
    """Accepted, rejected and repeated lines of every complete delivery, header-only files
    included."""
    found = tagged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("_error_reason").isNull()).alias("_good")
    )
    loaded = bronze.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("_loaded"))
    hashes = checksums.select(*DELIVERY, F.col("sha256").alias("file_hash_sha256"))
    on = list(DELIVERY)
    counted = complete_deliveries(lines).join(hashes, on).join(found, on, "left").join(loaded, on, "left")
    total, good, valid = (F.coalesce(c, F.lit(0)) for c in ("_lines", "_good", "_loaded"))
    return counted.select(
        *DELIVERY,
        F.col("_source").alias("source"),
        "file_hash_sha256",
        total.alias("total_raw_rows"),
        valid.alias("valid_rows"),
        (total - valid).alias("error_rows"),
        (good - valid).alias("duplicates_found"),
    )


# Fields that, normalised and with the citizen, tell curated rows apart (see `silver`).
KINDS = {CLASSES.name: ("clase",), EXAMS.name: ("tipo_examen",), LICENSES.name: ()}


def as_feed_rows(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Loaded CSV lines of a feed in the shape of its landed bronze rows.

    Their landing time is their load time. Lines have no landing sequence: only the last
    line of each curated row is kept, and -1 places it before landed rows of the same time.
    """
    keys = {f"_k{i}": norm_lower(c) for i, c in enumerate(KINDS[spec.name])} | {"_day": parse_date(spec.date_column)}
    own = bronze.filter(F.col("_source") == spec.name).withColumns(keys)
    last = keep_latest(own, ["ID_ciudadano", *keys], [F.col(c).desc() for c in ("landed_at", "line_no", "file_name")])
    return last.select(
        F.lit(-1).cast("bigint").alias("_row_seq"), F.col("landed_at").alias("_ingested_at"), F.col("file_name").alias("_source_file"),
        F.col("line_no").alias("_line_no"), "_source", "_row_hash", *spec.required,
    )


def tiers_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compliance after a load, with each citizen's risk tier before it."""
    earlier = before.select("ID_ciudadano", F.col("nivel_riesgo").alias("nivel_previo"))
    flags = ("crc_completo", "cea_completo", "licencia_activa", "proceso_completo", "inconsistencia_runt", "nivel_riesgo")
    return after.select("ID_ciudadano", *flags).join(earlier, "ID_ciudadano", "left")
