"""Delivered CSV files loaded into bronze, compared with a line-by-line version in plain
Python. The built deliveries are made up for the test."""

import csv
import datetime as dt
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from vialtrust import jobs
from vialtrust.config import FEEDS, LINEAGE_COLUMNS
from vialtrust.functions import NA_TOKENS, WHITESPACE
from vialtrust.plans import csv_load as CL
from vialtrust.plans.pipeline import JobRun, run_csv_load
from vialtrust.plans.workload import Workload
from vialtrust.sources import csv_lines as CSV

DAY1, DAY2, DAY3 = (dt.datetime(2025, 3, k, 3) for k in (1, 2, 3))
CLASS_HEADER = "ID_ciudadano,clase,horas,instructor,fecha"
LICENCE_HEADER = "fecha_actualizacion,ID_ciudadano,estado_licencia,observaciones"
FILES = [
    ("cea_clases_20250301_a.csv", DAY1, [
        "﻿" + CLASS_HEADER, "7,Teorica,2.0,Ana Ruiz,2025-01-05", "7,Teorica,2.0,Ana Ruiz,2025-01-05", "", " 007 ,Teorica,2.0,Ana Ruiz,2025-01-05",
        "x8,Teorica,2,Ana Ruiz,2025-01-05", "8,Teorica,2,Ana Ruiz,2025-01-05,,extra", "x9,a,b,c,d,e", "9,NA,n/a,,", "9"]),
    # The same record in another file that landed later takes the place of both copies above.
    ("cea_clases_20250302_b.csv", DAY2, [CLASS_HEADER + ",observaciones", '7,Teorica,2.0,Ana Ruiz,2025-01-05,"a remark, with a comma"', "9,,,,"]),
    # Landed twice without a change.
    ("runt_registros_20250301_a.csv", DAY1, [LICENCE_HEADER, "2025-02-01,7,Activa,", "2025-02-01,7,Activa,again", "2025-02-02,,Activa,"]),
    ("runt_registros_20250301_a.csv", DAY3, [LICENCE_HEADER, "2025-02-01,7,Activa,", "2025-02-01,7,Activa,again", "2025-02-02,,Activa,"]),
    # Equal landing and line: the greater file name wins.
    ("crc_examenes_20250301_a.csv", DAY1, ["ID_ciudadano,tipo_examen,resultado,fecha", "7,Medico,Aprobado,2025-01-01"]),
    ("crc_examenes_20250301_b.csv", DAY1, ["ID_ciudadano,tipo_examen,resultado,fecha", "7,Medico,Aprobado,2025-01-01"]),
    ("crc_examenes_20250302_a.csv", DAY2, ["ID_ciudadano,tipo_examen,resultado,fecha"]),
    ("crc_examenes_20250302_b.csv", DAY2, ["ID_ciudadano,resultado,fecha", "7,Aprobado,2025-01-01"]),
    ("otros_20250302_b.csv", DAY2, [CLASS_HEADER, "7,Teorica,2,Ana Ruiz,2025-01-05"]),
]


def built_lines(spark):
    rows = [(name, landed, k, line) for name, landed, lines in FILES for k, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")


def loaded_by_hand(lines):
    """The expected bronze lines and audit of rows (file_name, landed_at, line_no, line)."""
    deliveries = defaultdict(dict)
    for name, landed, number, line in lines:
        deliveries[name, landed][number] = line
    best, audits, order = {}, {}, {}
    for (name, landed), content in deliveries.items():
        spec = next((s for s in FEEDS if name.startswith(s.name + "_")), None)
        header = [h.strip(" ") for h in next(csv.reader([content[1].removeprefix("﻿")]))]
        if spec is None or not set(spec.required) <= set(header):
            continue
        digest = hashlib.sha256("".join(content[k] + "\n" for k in sorted(content)).encode()).hexdigest()
        audit = audits[name, landed] = Counter(hash=digest, feed=spec.name)
        for number, line in content.items():
            if number == 1 or line == "":
                continue
            audit["total"] += 1
            fields = next(csv.reader([line]))
            row = {h: None if v in NA_TOKENS else v for h, v in zip(header, fields)}
            number_text = (row.get("ID_ciudadano") or "").strip(WHITESPACE)
            valid = re.fullmatch("[0-9]+", number_text) and int(number_text) < 2**63
            if any(fields[len(header) : len(header) + 1]) or not valid:
                continue
            audit["good"] += 1
            key = (spec.name, *(row.get(c) for c in spec.required))
            place = (landed, number, name)
            if key not in best or place > order[key]:
                hours = (row.get("horas") or "").strip(WHITESPACE) if "horas" in spec.required else ""
                whole = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", hours)
                record = "|".join("nan" if row.get(c) is None else row[c] for c in spec.required)
                typed = {c: row.get(c) for c in (*spec.required, CL.REMARK)}
                typed |= {"ID_ciudadano": int(number_text), "horas": int(whole[1]) if whole else None}
                fixed = {"_source": spec.name, "_file_hash": digest, "_row_hash": hashlib.md5(record.encode()).hexdigest()}
                order[key], best[key] = place, {"file_name": name, "landed_at": landed, "line_no": number} | fixed | typed
    kept = Counter((row["file_name"], row["landed_at"]) for row in best.values())
    audit_rows = [
        (*delivery, a["feed"], a["hash"], a["total"], kept[delivery], a["total"] - kept[delivery], a["good"] - kept[delivery])
        for delivery, a in audits.items()
    ]
    return sorted((tuple(row.get(c) for c in CL.LOADED_COLUMNS) for row in best.values()), key=str), sorted(audit_rows)


def check(spark, lines):
    w = Workload(spark, tables={"feed_lines": lines})
    bronze, audit = loaded_by_hand([tuple(r) for r in lines.select(*CL.LINE, "line").collect()])
    assert sorted((tuple(r) for r in w.csv_bronze.collect()), key=str) == bronze
    assert sorted(tuple(r) for r in w.csv_load_audit.collect()) == audit
    return bronze, audit


def test_built_deliveries(spark):
    bronze, audit = check(spark, built_lines(spark))
    assert {row[:3] for row in bronze if row[3] == "runt_registros"} == {("runt_registros_20250301_a.csv", DAY3, 3)}
    unchanged = next(row for row in audit if row[:2] == ("runt_registros_20250301_a.csv", DAY1))
    assert unchanged[4:] == (3, 0, 3, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_deliveries(spark, data_root, scale):
    bronze, _ = check(spark, spark.read.parquet(os.path.join(data_root, scale, "feed_lines.parquet")))
    assert bronze


def test_nothing_delivered(spark):
    check(spark, built_lines(spark).limit(0))


def test_load_job_accounts_for_every_line_and_can_be_repeated(spark, tmp_path):
    lines, out = built_lines(spark), str(tmp_path)
    for loads in (1, 2):
        job = JobRun(spark, out)
        audit = run_csv_load(job, lines)
        bronze = [job.read(f"bronze_{spec.name}_csv") for spec in FEEDS]
        rejected = {tuple(r[:3]): r._error_reason for r in job.read("quarantine_csv").select(*CL.LINE, "_error_reason").collect()}
        kept = {tuple(r) for part in bronze for r in part.select(*CL.LINE).collect()}
        complete = CSV.complete_deliveries(lines)
        data = lines.join(complete, list(CSV.DELIVERY)).filter("line_no > 1 and line != ''").select(*CL.LINE).collect()
        assert not kept & set(rejected) and kept | set(rejected) == {tuple(r) for r in data}
        assert len(kept) == audit.agg({"valid_rows": "sum"}).first()[0]
        assert set(rejected.values()) == {CL.REASON_OVERLONG, CL.REASON_INVALID_ID, CL.REASON_DUPLICATE}
        log = [json.loads(r.value) for r in spark.read.text(f"{out}/logs/csv_load_audit").collect()]
        assert len(log) == loads * audit.count()
        assert all(entry["_ingest_inicio"] <= entry["_ingest_fin"] for entry in log)
    left_out = spark.read.json(job.written["entregas_omitidas"]).collect()
    assert [(r.file_name, r.faltantes) for r in left_out] == [("crc_examenes_20250302_b.csv", ["tipo_examen"])]


def test_files_of_a_folder_become_numbered_lines(spark, tmp_path):
    for name, _, lines in FILES[:2]:
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    found = CSV.delivered_lines(spark, str(tmp_path))
    # The reader drops the byte-order mark.
    expected = [(name, k, line.removeprefix("\ufeff")) for name, _, lines in FILES[:2] for k, line in enumerate(lines, start=1)]
    assert sorted(tuple(r) for r in found.select("file_name", "line_no", "line").collect()) == sorted(expected)
    assert dict(found.dtypes)["landed_at"] == "timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_landing_the_lines_with_the_feeds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    plain = Workload(spark, folder)
    records = CSV.feed_records(plain.feed_lines).toPandas()
    combined = {}
    for spec in FEEDS:
        landed = plain.raw(spec).select(*LINEAGE_COLUMNS, *spec.required).toPandas()
        lines = records[records["_source"] == spec.name].rename(columns={"landed_at": "_ingested_at", "file_name": "_source_file", "line_no": "_line_no"})
        # Landed rows follow CSV lines of the same time; their own sequence orders them.
        rows = pd.concat([lines.assign(_late=0, _row_seq=lines["_line_no"]), landed.assign(_late=1)])
        rows = rows.sort_values(["_ingested_at", "_late", "_row_seq", "_source_file"], kind="stable")
        rows["_row_seq"] = range(1, len(rows) + 1)
        chosen = rows[[*LINEAGE_COLUMNS, *spec.required]].astype(object)
        schema = plain.raw(spec).select(*LINEAGE_COLUMNS, *spec.required).schema
        combined[spec.name] = spark.createDataFrame(chosen.where(chosen.notna(), None).values.tolist(), schema, verifySchema=False)
    before = {r.ID_ciudadano: r.nivel_riesgo for r in plain.citizen_status.collect()}
    found = jobs.csv_backfill(spark, folder)
    expected = [(*r, before.get(r.ID_ciudadano)) for r in Workload(spark, tables=combined).citizen_status.select(found.columns[:-1]).collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(row[-1] != row[-2] for row in expected)
