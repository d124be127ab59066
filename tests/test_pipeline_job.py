"""The end-to-end job on landed tables: what it stores, what a rerun of a layer gives, and what
a failure leaves behind. The citizens added to the feeds are made up for the test."""

import csv
import glob
import json
import os

import pytest
from tests.conftest import make_feed

from vialtrust.config import CLASSES, EXAMS, FEEDS, LICENSES
from vialtrust.plans import pipeline as PL
from vialtrust.plans import reporting as R

COMPLETE, TWO_EXAMS, NO_ID = "700000001", "700000002", None
ADDED = {
    CLASSES: [(c, kind, "2", "Ana Ruiz", "2025-05-02") for c in (COMPLETE, TWO_EXAMS, NO_ID) for kind in ("Teorica", "Practica")] * 2,
    EXAMS: [(COMPLETE, kind, "Aprobado", "2025-05-01") for kind in ("Medico", "Psicologico", "Coordinacion")]
    + [(TWO_EXAMS, kind, "Aprobado", "2025-05-01") for kind in ("Medico", "Psicologico")],
    LICENSES: [(COMPLETE, "Activa", "2025-06-01"), (TWO_EXAMS, "Activa", "2025-06-01")],
}


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    """One run of the whole job over the smallest tables and the added rows."""
    source, out = (str(tmp_path_factory.mktemp(name)) for name in ("landed", "out"))
    for spec in FEEDS:
        landed = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{spec.name}.parquet"))
        landed.unionByName(make_feed(spark, spec, ADDED[spec], start_seq=9 * 10**15)).write.parquet(f"{source}/{spec.name}.parquet")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "revisiones_fraude.parquet")).write.parquet(f"{source}/revisiones_fraude.parquet")
    summary = PL.run_pipeline(spark, source, out).collect()
    return source, out, summary


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def report(out, name):
    """The JSON rows of a report's newest version, null fields included."""
    folder = sorted(glob.glob(f"{out}/{name}/v=*"))[-1]
    return [json.loads(line) for part in glob.glob(f"{folder}/*.json") for line in open(part, encoding="utf-8")]


def table(folder):
    return [row for part in glob.glob(f"{folder}/*.csv") for row in csv.DictReader(open(part, encoding="utf-8", newline=""))]


def test_compliance_of_the_added_citizens(spark, run):
    comp = PL.JobRun(spark, run[1]).read("tabla_cumplimiento")
    found = {str(r.ID_ciudadano): r for r in comp.filter("ID_ciudadano between 700000000 and 700000009").collect()}
    assert set(found) == {COMPLETE, TWO_EXAMS}
    assert found[COMPLETE].crc_completo and found[COMPLETE].proceso_completo and found[COMPLETE].nivel_riesgo == "BAJO"
    assert not found[TWO_EXAMS].crc_completo and found[TWO_EXAMS].cea_completo and found[TWO_EXAMS].nivel_riesgo == "CRITICO"
    assert comp.count() == comp.select("ID_ciudadano").distinct().count()


def test_logs_reports_and_exports(spark, run):
    source, out, summary = run
    job = PL.JobRun(spark, out)
    audit = spark.read.json(f"{out}/logs/ingest_audit").collect()
    assert {r._source for r in audit} == {s.name for s in FEEDS} and len(audit) == 3
    assert all(r.total_raw_rows == r.valid_rows + r.error_rows and r._ingest_inicio <= r._ingest_fin for r in audit)
    assert {r._tabla for r in spark.read.json(f"{out}/logs/quality").collect()} == {"cea_curated", "crc_curated", "runt_curated"}

    comp, alerts = job.read("tabla_cumplimiento"), job.read("alertas_fraude")
    (kpis,), (executive,) = report(out, "kpis"), report(out, "resumen_ejecutivo")
    assert kpis["total_ciudadanos"] == comp.count() == summary[0].total_ciudadanos
    assert executive["alertas_fraude_total"] == alerts.count() == summary[0].total_alertas_fraude
    assert summary[0].filas_validas == sum(r.valid_rows for r in audit)
    whole = report(out, "reporte_calidad")
    parts = [row for name in {r["tabla"] for r in whole} for row in report(out, f"reporte_calidad_{name}")]
    assert sorted(map(str, whole)) == sorted(map(str, parts)) and len(whole) > 50

    exported = table(executive["dataset_path"])
    assert len(exported) == comp.count() and tuple(exported[0]) == tuple(c for c in R.EXPORT_COMPLIANCE_COLUMNS)
    mine = next(row for row in exported if row["ID_ciudadano"] == TWO_EXAMS)
    assert (mine["crc_completo"], mine["nivel_riesgo"], mine["ultimo_examen_fecha"]) == ("false", "CRITICO", "2025-05-01")
    listed = table(sorted(glob.glob(f"{out}/{R.EXPORT_ALERTS_NAME}/v=*"))[-1])
    assert sorted(r["detalle"] for r in listed) == sorted(r.detalle for r in alerts.select("detalle").collect())
    files = report(out, "exports/expedientes")
    assert sum(len(f["alertas"]) for f in files) == alerts.filter("ID_ciudadano is not null").count()
    assert any(v["valido_hasta"] is None for f in files for v in f["licencias"])


def test_feed_in_one_file_is_tagged_by_several_tasks(spark, tmp_path, monkeypatch):
    for spec in FEEDS:
        make_feed(spark, spec, ADDED[spec]).coalesce(1).write.parquet(f"{tmp_path}/{spec.name}.parquet")
    tag_rows, tasks = PL.B.tag_rows, []

    def counting(raw, spec):
        tasks.append(raw.rdd.getNumPartitions())
        return tag_rows(raw, spec)

    monkeypatch.setattr(PL.B, "tag_rows", counting)
    PL.run_bronze(PL.JobRun(spark, str(tmp_path / "out")), str(tmp_path))
    assert len(tasks) == 3 and min(tasks) > 1
