"""Business rules on small feeds built in the test (citizen IDs and names are made up)."""

import datetime as dt

import pytest

from vialtrust.config import CLASSES, EXAMS, LICENSES
from vialtrust.plans import reporting as R
from vialtrust.plans.workload import Workload
from vialtrust.sources.tables import MissingColumnsError

from .conftest import LOAD_TS, make_feed

CLASS_ROWS = [
    ("1", "Teorica", "3", "garcia", "2025-01-10"),
    ("1", "Practica", "4", "Lopez", "2025-01-15"),
    ("2", "Teorica", "2", "Diaz", "2025-02-01"),
    (None, "Practica", "3", "Gomez", "2025-03-01"),
    ("3", "Practica", "5", "garcia", "2025-01-10"),
]
EXAM_ROWS = [
    ("1", "Medico", "Aprobado", "2025-01-05"),
    ("1", "Psicologico", "Aprobado", "2025-01-06"),
    ("1", "Coordinacion", "Aprobado", "2025-01-07"),
    ("2", "Medico", "Reprobado", "2025-02-01"),
    ("2", "Psicologico", "Aprobado", "2025-02-02"),
]
LICENSE_ROWS = [
    ("1", "Activa", "2025-06-01"),
    ("2", "Suspendida", "2025-07-01"),
    ("3", "Activa", "2025-08-01"),
]


def workload(spark, classes=CLASS_ROWS, exams=EXAM_ROWS, licenses=LICENSE_ROWS):
    return Workload(
        spark,
        tables={
            CLASSES.name: make_feed(spark, CLASSES, classes, start_seq=1000),
            EXAMS.name: make_feed(spark, EXAMS, exams, start_seq=2000),
            LICENSES.name: make_feed(spark, LICENSES, licenses, start_seq=3000),
        },
        materialize=False,
    )


def test_small_pipeline_end_to_end(spark):
    w = workload(spark)
    hours = {(r.ID_ciudadano, str(r.fecha_date)): r.horas_acum_ciudadano for r in w.silver_classes.collect()}
    assert hours == {(1, "2025-01-10"): 3, (1, "2025-01-15"): 7, (2, "2025-02-01"): 2, (3, "2025-01-10"): 5}
    passes = sorted((r.ID_ciudadano, str(r.fecha_date), r.examenes_aprobados_acum) for r in w.silver_exams.collect())
    assert passes == [(1, "2025-01-05", 1), (1, "2025-01-06", 2), (1, "2025-01-07", 3), (2, "2025-02-01", 0), (2, "2025-02-02", 1)]
    comp = {r.ID_ciudadano: r for r in w.compliance.collect()}
    assert {k: (v.crc_completo, v.cea_completo, v.inconsistencia_runt, v.nivel_riesgo) for k, v in comp.items()} == {
        1: (True, True, False, "BAJO"),
        2: (False, False, False, "MEDIO"),
        3: (False, False, True, "CRITICO"),
    }
    alerts = sorted((r.sk_alerta, r.ID_ciudadano, r.tipo_alerta) for r in w.fraud_alerts.collect())
    assert alerts == [(1, 2, "F2_CEA_MUY_RAPIDO"), (2, 3, "F2_CEA_MUY_RAPIDO"), (3, 3, "F3_LICENCIA_SIN_CRC")]
    assert w.dim_citizen.count() == 3 and w.dim_date.count() == 10 and w.dim_instructor.count() == 3
    k = w.kpis.collect()[0]
    assert (k.pct_proceso_completo, k.pct_crc_completo, k.pct_cea_completo, k.pct_inconsistencia_runt) == (33.33,) * 4
    q = w.quarantine.collect()
    assert [(r.ID_ciudadano, r._error_reason) for r in q] == [(None, "ID_ciudadano inválido o nulo")]


def test_dense_keys_and_foreign_keys(spark):
    w = workload(spark)
    for df, key in ((w.dim_citizen, "sk_ciudadano"), (w.dim_date, "sk_fecha"), (w.fact_classes, "sk_fact_cea"),
                    (w.fact_exams, "sk_fact_crc"), (w.dim_license, "sk_runt"), (w.fraud_alerts, "sk_alerta")):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), key
    # Citizens with a class come first by ID, then exam-only, then licence-only.
    assert [r.ID_ciudadano for r in w.dim_citizen.orderBy("sk_ciudadano").collect()] == [1, 2, 3]
    facts = w.fact_classes.collect()
    assert all(r.sk_ciudadano is not None and r.sk_fecha is not None and r.sk_instructor is not None for r in facts)


def test_exact_duplicates_and_invalid_ids(spark):
    rows = [("7", "Teorica", "1", "a", "2025-01-01")] * 2 + [("abc", "Teorica", "1", "a", "2025-01-01")] * 2 + [
        (" 7", "Teorica", "1", "a", "2025-01-01")
    ]
    w = workload(spark, classes=rows)
    reasons = sorted((r._row_seq, r._error_reason) for r in w.quarantine.filter("_source = 'cea_clases'").collect())
    assert reasons == [(1000, "Duplicado exacto – descartado"), (1002, "ID_ciudadano inválido o nulo"),
                       (1003, "ID_ciudadano inválido o nulo")]
    a = w.ingest_audit.filter("_source = 'cea_clases'").collect()[0]
    assert (a.total_raw_rows, a.valid_rows, a.error_rows, a.duplicates_found) == (5, 2, 3, 1)
    # ' 7' and '7' are different raw rows but one citizen in silver.
    assert w.silver_classes.count() == 1


def test_same_day_latest_delivery_wins_and_running_hours_skip_nulls(spark):
    later = LOAD_TS + dt.timedelta(days=1)
    rows = [
        ("1", "Teorica", "3", "x", "2025-01-10"),
        {"ID_ciudadano": "1", "clase": "Teorica", "horas": "99", "instructor": "x", "fecha": "2025-01-10", "_ingested_at": later},
        ("1", "Practica", "n/a", "x", "2025-01-11"),
        ("1", "Practica", "2", "x", "2025-01-12"),
    ]
    w = workload(spark, classes=rows)
    got = sorted((str(r.fecha_date), r.horas, r.horas_acum_ciudadano) for r in w.silver_classes.collect())
    assert got == [("2025-01-10", 99, 99), ("2025-01-11", None, None), ("2025-01-12", 2, 101)]


def test_exam_completion_and_contradictions(spark):
    exams = [
        ("5", "Medico", "Reprobado", "2025-01-01"),
        ("5", "Medico", "Aprobado", "2025-01-02"),
        ("5", "Psicologico", "Aprobado", "2025-01-02"),
        ("5", "Coordinacion", "Aprobado", "2025-01-02"),
        ("6", "Medico", "Aprobado", "2025-01-03"),
        ("6", "Medico", "Reprobado", "2025-01-03"),
        ("6", "Psicologico", None, "2025-01-03"),
    ]
    w = workload(spark, exams=exams)
    s = {r.ID_ciudadano: r for r in w.exam_summary.collect()}
    assert s[5].crc_tipos_completos and not s[5].crc_todos_aprobados and not s[5].crc_completo
    assert s[6].examenes_reprobados == 2  # the null result counts as failed
    f4 = [(r.ID_ciudadano, r.tipo_examen_norm, str(r.fecha_date)) for r in w.fraud_contradictory_results.collect()]
    assert f4 == [(6, "medico", "2025-01-03")]
    assert w.silver_exams.filter("ID_ciudadano = 6 AND tipo_examen_norm = 'medico'").count() == 1


def test_complete_citizen_without_licence_is_high_risk(spark):
    classes = [("9", "Teorica", "1", "a", "2025-01-01"), ("9", "Práctica", "1", "a", "2025-02-01")]
    exams = [("9", t, "Aprobado", "2025-01-05") for t in ("Medico", "Psicologico", "Coordinacion")]
    w = workload(spark, classes=classes, exams=exams, licenses=[("8", "Activa", "2025-01-01")])
    r = w.compliance.filter("ID_ciudadano = 9").collect()[0]
    assert (r.nivel_riesgo, r.licencia_activa, r.inconsistencia_runt) == ("ALTO", None, True)


def test_instructor_overload_threshold_and_null_instructor(spark):
    ten = [(str(i), "Teorica", "1", "ana lopez", "2025-01-01") for i in range(10)]
    eleven = [(str(i), "Teorica", "1", " ANA LOPEZ", "2025-01-02") for i in range(11)]
    nulls = [(str(i), "Teorica", "1", None, "2025-01-03") for i in range(11)]
    w = workload(spark, classes=ten + eleven + nulls)
    got = [(r.instructor_norm, str(r.fecha_date), r.clases_dia) for r in w.fraud_instructor_overload.collect()]
    assert got == [("Ana Lopez", "2025-01-02", 11)]


def test_fast_completion_spans(spark):
    classes = [("1", "Teorica", "1", "a", "2025-01-01"), ("1", "Practica", "1", "a", "2025-01-03"),
               ("2", "Teorica", "1", "a", "2025-01-01"), ("2", "Practica", "1", "a", "2025-01-04")]
    w = workload(spark, classes=classes)
    assert [(r.ID_ciudadano, r.dias_proceso_cea, r.detalle) for r in w.fraud_fast_completion.collect()] == [
        (1, 2, "CEA completado en 2 días")
    ]


def test_missing_required_column_is_named(spark):
    df = make_feed(spark, LICENSES, LICENSE_ROWS).drop("estado_licencia")
    w = Workload(spark, tables={LICENSES.name: df}, materialize=False)
    with pytest.raises(MissingColumnsError, match="estado_licencia"):
        w.tagged(LICENSES)


def test_empty_feeds_give_typed_empty_results(spark):
    w = workload(spark, classes=[], exams=[], licenses=[])
    assert w.fraud_alerts.count() == 0
    k = w.kpis.collect()[0]
    assert k.total_ciudadanos == 0 and k.pct_proceso_completo is None
    assert [r.total_raw_rows for r in w.ingest_audit.collect()] == [0, 0, 0]
    assert R.measures_fraud(w.fraud_alerts).collect()[0].alertas == 0
