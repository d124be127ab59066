"""Monitors with no exact statement: approximations against exact counts, the fraud model
against held-out labels, and rule F1 against a brute-force count."""

import os

import pytest

from vialtrust import jobs
from vialtrust.plans import fraud as FR
from vialtrust.plans.workload import Workload


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_citizens_within_two_percent(spark, folder):
    est = {r._source: r.ciudadanos_aprox for r in jobs.approx_citizens_per_source(spark, folder).collect()}
    w = Workload(spark, folder)
    for name, df in w.bronze_by_feed.items():
        exact = df.select("ID_ciudadano").distinct().count()
        assert abs(est[name] - exact) <= 0.02 * exact


def test_approx_quartiles_rank_bound(spark, folder):
    q = jobs.approx_hours_quartiles(spark, folder).collect()[0]
    hours = [r.horas for r in Workload(spark, folder).silver_classes.filter("horas IS NOT NULL").select("horas").collect()]
    hours.sort()
    n = len(hours)
    for value, frac in ((q.p25, 0.25), (q.p50, 0.5), (q.p75, 0.75)):
        ranks = [i + 1 for i, h in enumerate(hours) if h == value]
        assert ranks and min(abs(r - frac * n) for r in ranks) <= 0.01 * n


def test_top_instructors_bounds(spark, folder):
    top = {r.instructor_norm: r.clases_aprox for r in jobs.approx_top_instructors(spark, folder).collect()}
    sc = Workload(spark, folder).silver_classes.filter("instructor_norm IS NOT NULL")
    n = sc.count()
    exact = {r.instructor_norm: r["count"] for r in sc.groupBy("instructor_norm").count().collect()}
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for name, est in top.items():
        assert abs(est - exact[name]) <= 0.001 * n and exact[name] >= twentieth - 0.002 * n
    for name, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert name in top


def test_instructor_pass_rate_brute_force(spark, folder):
    w = Workload(spark, folder)
    got = {(r.instructor_norm, r.fecha_date): (r.examenes, r.aprobados) for r in jobs.fraud_instructor_pass_rate(spark, folder).collect()}
    main = {r.ID_ciudadano: r.instructor_norm for r in FR.primary_instructors(w.silver_classes).collect()}
    counts = {}
    for r in w.silver_exams.select("ID_ciudadano", "fecha_date", "resultado_aprobado").collect():
        if r.ID_ciudadano in main:
            k = (main[r.ID_ciudadano], r.fecha_date)
            e, a, c = counts.get(k, (0, 0, set()))
            c.add(r.ID_ciudadano)
            counts[k] = (e + 1, a + int(r.resultado_aprobado), c)
    want = {k: (e, a) for k, (e, a, c) in counts.items() if len(c) >= 5 and a / e > 0.5}
    assert got == want
