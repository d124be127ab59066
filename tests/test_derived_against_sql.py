"""Results about past states, keys, cases and kept alerts give the same rows as DuckDB running
their plain SQL over the same landed tables."""

import datetime as dt
import os

import duckdb
import pytest

from vialtrust import jobs
from vialtrust.plans import derived_sql as sql

TABLES = ("cea_clases", "crc_examenes", "runt_registros", "revisiones_fraude", "alertas_historico", "revisiones_alertas")
CHECKED = [
    "gold_key_integrity", "compliance_trend_monthly", "license_before_training", "risk_tier_changes", "quarantine_recovery",
    "citizen_case_file", "alert_digest_daily", "alert_case_outcomes",
    "alert_tickets",
]


def plain(value):
    """Rows, structs and lists as tuples, so that both engines' values compare."""
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return round(value, 6) if isinstance(value, float) else value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    found = getattr(jobs, name)(spark, folder)
    statement = con.execute(getattr(sql, f"{name.upper()}_SQL"))
    assert found.columns == [column[0] for column in statement.description]
    expected = sorted(map(plain, statement.fetchall()), key=str)
    assert sorted(map(plain, found.collect()), key=str) == expected and expected


def test_last_month_of_the_trend_is_the_present(spark, folder):
    trend = jobs.compliance_trend_monthly(spark, folder).collect()
    last = max(r.mes for r in trend)
    now = {r.nivel_riesgo: r.ciudadanos for r in jobs.risk_distribution(spark, folder).collect()}
    assert {r.nivel_riesgo: r.ciudadanos for r in trend if r.mes == last} == now
