"""Bronze layer: validate citizen IDs, drop exact duplicates, type and fingerprint rows.

Every raw row is tagged once with its fate (kept, invalid ID, exact duplicate); bronze,
quarantine, the audit and the duplicate listing are filters and aggregates over that one
tagged DataFrame, so the window that finds duplicates runs once per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.config import CLASSES, LINEAGE_COLUMNS, FeedSpec
from vialtrust.functions import id_number, is_valid_id, na_to_null, raw_record, whole_number
from vialtrust.operators.dedup import keep_latest
from vialtrust.sources.tables import check_required_columns

# Rejection reasons written to quarantine.
REASON_INVALID_ID = "ID_ciudadano inválido o nulo"
REASON_DUPLICATE = "Duplicado exacto – descartado"


def _clean_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows with the NA rule applied to the required fields, the row record and
    fingerprint, and the parsed ID."""
    return _with_record(_clean_fields(raw, spec), spec)


def _clean_fields(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    check_required_columns(raw, spec)
    extras = [c for c in spec.extras if c in raw.columns]
    return raw.select(
        *LINEAGE_COLUMNS,
        *[na_to_null(F.col(c)).alias(c) for c in spec.required],
        *extras,
    )


def _with_record(cleaned: DataFrame, spec: FeedSpec) -> DataFrame:
    return (
        cleaned.withColumn("_source", F.lit(spec.name))
        .withColumn("_registro", raw_record(spec.required))
        .withColumn("_row_hash", F.md5(F.col("_registro")))
        .withColumn("_id_num", id_number("ID_ciudadano"))
        .withColumn("_valid", F.col("_id_num").isNotNull())
    )


def tag_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cleaned rows with the greatest _row_seq among exact copies and the rejection reason
    (null for rows that go to bronze).

    Exact copies are rows with a valid ID that are equal in every raw required field
    (nulls equal); only the copy with the greatest _row_seq is kept. A row with an
    invalid ID is never a duplicate.
    """
    copies = Window.partitionBy("_valid", *spec.required)
    tagged = _clean_rows(raw, spec).withColumn("_row_seq_kept", F.max("_row_seq").over(copies))
    reason = (
        F.when(~F.col("_valid"), F.lit(REASON_INVALID_ID))
        .when(F.col("_row_seq") != F.col("_row_seq_kept"), F.lit(REASON_DUPLICATE))
    )
    return tagged.withColumn("_error_reason", reason)


def rows_with_copies(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bronze rows from before exact copies are dropped, for results that copies can't
    change. Finding them takes a shuffle of all rows, which such results save."""
    reason = F.when(~F.col("_valid"), F.lit(REASON_INVALID_ID))
    return bronze_from_tagged(_clean_rows(raw, spec).withColumn("_error_reason", reason), spec)


def invalid_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows rejected for their ID, with their raw fields after the NA rule."""
    return _clean_rows(raw, spec).filter(~F.col("_valid"))


def bronze_from_tagged(tagged: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows that pass ingest, typed: numeric ID, whole-number hours for classes."""
    extras = [c for c in spec.extras if c in tagged.columns]
    typed = []
    for c in spec.required:
        if c == "ID_ciudadano":
            typed.append(F.col("_id_num").alias("ID_ciudadano"))
        elif spec.name == CLASSES.name and c == "horas":
            typed.append(whole_number("horas").alias("horas"))
        else:
            typed.append(F.col(c))
    return tagged.filter(F.col("_error_reason").isNull()).select(
        *LINEAGE_COLUMNS, "_source", "_row_hash", *typed, *extras
    )


def quarantine_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected rows with their reason; the ID stays the raw string after the NA rule."""
    return tagged.filter(F.col("_error_reason").isNotNull()).select(
        "_source",
        "_row_seq",
        "_ingested_at",
        "_source_file",
        "_line_no",
        F.col("ID_ciudadano"),
        F.col("_registro").alias("registro"),
        "_row_hash",
        "_error_reason",
    )


def bronze_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bronze rows without the other rows' fates. Superseded copies are dropped by each task
    before the shuffle, so a row repeated very often doesn't gather in one place. Fingerprints
    and numbers are derived behind the shuffle, so that only the fields themselves cross it."""
    valid = _clean_fields(raw, spec).filter(is_valid_id("ID_ciudadano"))
    kept = keep_latest(valid, spec.required, [F.col("_row_seq").desc()])
    return bronze_from_tagged(_with_record(kept, spec).withColumn("_error_reason", F.lit(None)), spec)


def audit(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's audit row from counted records, without comparing single rows."""
    records = _clean_rows(raw, spec).groupBy("_valid", *spec.required).agg(F.count(F.lit(1)).alias("_n"))
    total, kept = F.coalesce(F.sum("_n"), F.lit(0)), F.count_if("_valid")
    return records.agg(
        total.alias("total_raw_rows"),
        kept.alias("valid_rows"),
        (total - kept).alias("error_rows"),
        (F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)) - kept).alias("duplicates_found"),
    ).select(F.lit(spec.name).alias("_source"), "*")


def audit_from_tagged(tagged: DataFrame, source: str) -> DataFrame:
    """One audit row for a feed, present even when the feed is empty."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_raw_rows"),
        F.count_if(F.col("_error_reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("_error_reason").isNotNull()).alias("error_rows"),
        F.count_if(F.col("_error_reason") == REASON_DUPLICATE).alias("duplicates_found"),
    ).select(F.lit(source).alias("_source"), "*")


def exact_duplicates_from_tagged(tagged: DataFrame) -> DataFrame:
    """Dropped exact copies, each with the _row_seq of the copy kept in its place."""
    return tagged.filter(F.col("_error_reason") == REASON_DUPLICATE).select(
        "_source", "_row_seq", F.col("_row_seq_kept").alias("_row_seq_conservado"), "_row_hash"
    )


def fingerprints(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """_row_hash of every raw row, valid or not."""
    check_required_columns(raw, spec)
    return raw.select(
        F.lit(spec.name).alias("_source"),
        "_row_seq",
        F.md5(raw_record([na_to_null(F.col(c)) for c in spec.required])).alias("_row_hash"),
    )
