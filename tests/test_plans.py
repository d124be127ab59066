"""Physical-plan checks: the core results run without Python evaluation, and nothing
large is funnelled into a single partition."""

import os
import re

import pytest

from vialtrust import jobs
from vialtrust.plans import workload

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", ["silver_classes", "compliance", "fraud_alerts", "fact_classes", "kpis"])
def test_plan_is_jvm_only_and_single_partition_only_on_small_aggregates(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Only the per-slice size table of a dense key (one row per partition) or a
            # one-row aggregate may be gathered into one partition.
            assert "HashAggregate" in child, line


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.risk_distribution(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    # The scans read only what the tiers need: the required raw fields (the exact-duplicate
    # rule compares all of them) and lineage, never the wide remark or extra columns.
    for line in scans:
        assert "observaciones" not in line and "centro" not in line and "categoria" not in line
        assert "_source_file" not in line and "_line_no" not in line


def test_whole_rows_are_shuffled_once_for_running_hours(spark, data_root):
    df = jobs.silver_classes(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    steps = [(len(m.group(1)), m.group(2)) for m in re.finditer(r"^([ :]*[+:]- )(.*)", plan, re.MULTILINE)]
    at = next(i for i, (_, step) in enumerate(steps) if "FileScan" in step and "observaciones" in step)
    depth, above = steps[at][0], []
    for d, step in reversed(steps[:at]):
        if d < depth:
            depth = d
            above.append(step)
    # Dealing a small file's rows over the cores is no part of curation.
    assert sum("Exchange hashpartitioning" in x and "REPARTITION_BY_NUM" not in x for x in above) == 1


def test_fingerprints_are_derived_behind_the_shuffle_of_bronze_rows(spark, data_root):
    df = jobs.bronze_classes(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("md5(") < plan.index("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize("name", ["star_slice_instructor", "star_slice_calendar", "exam_slice_monthly"])
def test_slices_build_their_tables_from_rows_curated_once(spark, data_root, monkeypatch, name):
    stored = []
    monkeypatch.setattr(workload, "store", lambda df, layer, store=workload.store: stored.append(layer) or store(df, layer))
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(stored) == ["silver_classes", "silver_exams", "silver_licenses"]
