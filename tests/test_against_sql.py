"""Every query with a plain SQL statement of its rules gives the same rows as DuckDB
running that statement over the same landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from vialtrust import jobs
from vialtrust.plans import duckdb_sql as sql

TABLES = ("cea_clases", "crc_examenes", "runt_registros", "revisiones_fraude", "feed_lines")

CHECKED = [
    "bronze_classes", "bronze_exams", "bronze_licenses", "quarantine", "ingest_audit", "exact_duplicates",
    "row_fingerprint", "id_validation", "id_variant_groups", "hours_cast", "silver_classes", "silver_exams",
    "silver_licenses", "parse_dates", "invalid_dates", "normalize_instructor", "dedup_latest", "running_hours",
    "running_passes", "domain_violations", "exam_summary", "class_summary", "compliance", "risk_distribution",
    "registry_inconsistencies", "citizen_feed_coverage", "dim_citizen", "dim_date", "dim_instructor", "fact_classes",
    "fact_exams", "dim_license", "gold_star_schema", "fraud_fast_completion", "fraud_license_without_exam",
    "fraud_contradictory_results", "fraud_instructor_overload", "fraud_alerts", "kpis", "export_compliance",
    "measures_general", "measures_exams", "measures_classes", "measures_licenses", "measures_fraud",
    "star_slice_calendar", "star_slice_instructor", "exam_slice_monthly", "alert_digest", "alert_timeline_weekly",
    "class_metrics", "exam_metrics", "license_metrics", "value_counts", "profile_duplicates", "profile_numeric",
    "data_contract_checks", "heavy_citizens", "late_arrivals", "change_detection", "license_history_scd2",
    "license_status_transitions", "review_verdicts_current", "alert_review_precision", "citizen_anomaly_scores",
    "file_checksums", "redelivered_files", "required_columns_check",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = _rows(df.collect())
    want = _rows(con.execute(getattr(sql, name.upper() + "_SQL")).fetchall())
    assert len(got) == len(want)
    assert got == want
