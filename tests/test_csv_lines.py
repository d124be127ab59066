"""Delivered CSV files held as lines; the rows are made up for the test."""

import csv
import datetime as dt
import hashlib
import io

from pyspark.sql import functions as F

from vialtrust.sources import csv_lines as CSV
from vialtrust.sources.csv_lines import split_fields

T1 = dt.datetime(2025, 3, 1, 3, 0, 0)
T2 = dt.datetime(2025, 3, 2, 3, 0, 0)


def lines_frame(spark, files):
    rows = []
    for name, landed, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((name, landed, i, line))
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")


FILES = [
    ("cea_clases_20250301_r1.csv", T1, [
        "﻿ID_ciudadano, fecha ,clase,horas,instructor,observaciones",
        '7,2025-01-05,Teorica,2,"Diaz, Ana","dijo ""hola"""',
        "8,2025-01-06,Practica,NA,Lopez",
        "",
        "9,2025-01-07,Teorica,1,Ruiz,nota,desborde",
        "10,2025-01-08,Teorica,1,Ruiz,nota,",
    ]),
    ("crc_examenes_20250301_r2.csv", T1, ["ID_ciudadano,tipo_examen,resultado", "7,Medico,Aprobado"]),
    ("runt_registros_20250301_r3.csv", T1, ["ID_ciudadano,estado_licencia,fecha_actualizacion", "7,Activa,2025-02-01"]),
    ("runt_registros_20250301_r3.csv", T2, ["ID_ciudadano,estado_licencia,fecha_actualizacion", "7,Activa,2025-02-01"]),
]


def test_header_binding_quotes_and_na(spark):
    recs = {r.line_no: r for r in CSV.feed_records(lines_frame(spark, FILES)).filter("_source = 'cea_clases'").collect()}
    assert sorted(recs) == [2, 3, 6]
    assert (recs[2].ID_ciudadano, recs[2].fecha, recs[2].instructor, recs[2].observaciones) == ("7", "2025-01-05", "Diaz, Ana", 'dijo "hola"')
    assert recs[3].horas is None and recs[3].observaciones is None  # NA token, and a short line padded
    assert recs[6].observaciones == "nota"  # a trailing empty extra field is not an error


def test_missing_required_columns_and_malformed_lines(spark):
    lines = lines_frame(spark, FILES)
    missing = [(r.file_name, list(r.faltantes)) for r in CSV.required_columns_check(lines).collect()]
    assert missing == [("crc_examenes_20250301_r2.csv", ["fecha"])]
    bad = [(r.line_no, r.campos, r.campos_cabecera) for r in CSV.malformed_lines(lines).collect()]
    assert bad == [(5, 7, 6)]
    assert CSV.feed_records(lines).filter("_source = 'crc_examenes'").count() == 0
    assert CSV.feed_records(lines).filter("_source = 'runt_registros'").count() == 2  # landed twice


def test_checksums_and_redeliveries(spark):
    lines = lines_frame(spark, FILES)
    sums = {(r.file_name, r.landed_at): (r.lineas, r.sha256) for r in CSV.file_checksums(lines).collect()}
    for name, landed, content in FILES:
        expected = hashlib.sha256("".join(line + "\n" for line in content).encode("utf-8")).hexdigest()
        assert sums[(name, landed)] == (len(content), expected)
    red = [(r.file_name, r.entregas, r.identicas) for r in CSV.redelivered_files(CSV.file_checksums(lines)).collect()]
    assert red == [("runt_registros_20250301_r3.csv", 2, True)]


def test_fields_agree_with_the_csv_module(spark):
    fields = [
        ["", "a", "b"], ["", "", ""], ["a", "b", ""], ['say "no"', "x,y", "z"], ["", ",", '"'], ['"', '""', ""],
        ["x" * 50_000 + ',"' + "y" * 10, "b", "c"], ["plain"], ['5" pipe', "b"], ["", '",', "a"],
    ]
    lines = []
    for k, row in enumerate(fields):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            out = io.StringIO()
            csv.writer(out, quoting=quoting, lineterminator="").writerow(row)
            lines.append((k, out.getvalue()))
    lines.append((8, '5" pipe,b'))
    found = spark.createDataFrame(lines, "k int, line string").select("k", split_fields(F.col("line")).alias("f")).collect()
    assert [(r.k, r.f) for r in found] == [(k, fields[k]) for k, _ in lines]
