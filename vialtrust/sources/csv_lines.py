"""Delivered CSV files held as raw text lines: header binding, parsing and checksums.

Every delivery is one (file_name, landed_at). Its header (line 1) is parsed once and
joined back to the data lines by delivery, and fields are bound to header names rather
than positions, so reordered and extra columns are handled per file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialtrust.config import FEEDS
from vialtrust.functions import na_to_null

DELIVERY = ("file_name", "landed_at")
BYTE_ORDER_MARK = "﻿"
# Stands for a comma between fields while a line is taken apart. Unicode reserves it for
# internal use, so no text holds it.
_BETWEEN = "\ufdd0"
_OUTSIDE, _INSIDE, _CLOSED = 0, 1, 2
_FEED_PREFIX = r"^(" + "|".join(s.name for s in FEEDS) + r")_"

# Business columns of the parsed feed records, the union over the three feeds.
RECORD_COLUMNS = (
    "ID_ciudadano", "clase", "horas", "instructor", "fecha", "tipo_examen", "resultado",
    "fecha_actualizacion", "estado_licencia", "observaciones",
)


def split_fields(line: Column) -> Column:
    """CSV fields of a line, quotes removed and doubled quotes unescaped; untrimmed.

    A line with quotes is cut at them and put together again piece by piece: a quote at the
    start of a field opens it, the next one closes it, two in a row inside are one quote,
    and any other is plain text. The work grows with the quotes, not with a field's length.
    """
    pieces = F.split(line, '"', -1)

    def commas(text: Column) -> Column:
        return F.replace(text, F.lit(","), F.lit(_BETWEEN))

    def add(state: Column, piece: Column) -> Column:
        text, mode = state["text"], state["mode"]
        opens = (mode == _OUTSIDE) & ((text == "") | text.endswith(_BETWEEN))
        return F.struct(
            F.when(mode == _INSIDE, F.concat(text, commas(piece)))
            .when(mode == _CLOSED, F.concat(text, F.lit('"'), piece))
            .when(opens, F.concat(text, piece))
            .otherwise(F.concat(text, F.lit('"'), commas(piece)))
            .alias("text"),
            F.when(mode == _INSIDE, F.when(piece == "", _CLOSED).otherwise(_OUTSIDE))
            .when((mode == _CLOSED) | opens, _INSIDE)
            .otherwise(_OUTSIDE)
            .alias("mode"),
        )

    start = F.struct(commas(F.get(pieces, F.lit(0))).alias("text"), F.lit(_OUTSIDE).alias("mode"))
    quoted = F.aggregate(
        F.slice(pieces, F.lit(2), F.size(pieces)), start, add, lambda state: F.split(state["text"], _BETWEEN, -1)
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def feed_of(file_name: Column) -> Column:
    """The feed a file belongs to, from its name prefix; null for unknown files."""
    name = F.regexp_extract(file_name, _FEED_PREFIX, 1)
    return F.when(name != "", name)


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: feed, header names (byte-order mark removed, trimmed) and the
    required columns the header lacks, in the feed's required order."""
    head = lines.filter(F.col("line_no") == 1).select(
        *DELIVERY,
        feed_of(F.col("file_name")).alias("_source"),
        F.transform(
            split_fields(F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")), lambda h: F.trim(h)
        ).alias("_header"),
    )
    required = F.lit(None).cast("array<string>")
    for spec in FEEDS:
        required = F.when(F.col("_source") == spec.name, F.array(*[F.lit(c) for c in spec.required])).otherwise(required)
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("_header"), c))
    return head.withColumn("faltantes", missing)


def complete_deliveries(lines: DataFrame) -> DataFrame:
    """Deliveries of a known feed whose header has every required column."""
    known = F.col("_source").isNotNull() & (F.size("faltantes") == 0)
    return headers(lines).filter(known).drop("faltantes")


def required_columns_check(lines: DataFrame) -> DataFrame:
    """Deliveries whose header lacks a required column, naming the missing columns."""
    return headers(lines).filter(F.size("faltantes") > 0).select(*DELIVERY, "_source", "faltantes")


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines of deliveries of known feeds whose header is complete, with
    their fields and their header."""
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).withColumn("_fields", split_fields(F.col("line")))
    return data.join(complete_deliveries(lines), list(DELIVERY))


def _overflows() -> Column:
    n_head = F.size("_header")
    beyond = F.try_element_at(F.col("_fields"), (n_head + 1).cast("int"))
    return (F.size("_fields") > n_head) & F.coalesce(beyond != "", F.lit(False))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a non-empty field beyond their file's header."""
    d = _data_lines(lines)
    return d.filter(_overflows()).select(
        *DELIVERY,
        "line_no",
        F.size("_fields").alias("campos"),
        F.size("_header").alias("campos_cabecera"),
        "line",
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines of complete deliveries with their fields bound to the header by
    name: missing columns are null, values untrimmed, NA tokens null. `_overlong` marks
    lines with a non-empty field beyond the header."""
    d = _data_lines(lines)

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), name).cast("int")
        return na_to_null(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))).alias(name)

    return d.select(*DELIVERY, "line_no", "_source", *[field(c) for c in RECORD_COLUMNS], "line", _overflows().alias("_overlong"))


def feed_records(lines: DataFrame) -> DataFrame:
    """Parsed raw feed records. Over-long lines are left to `malformed_lines`."""
    return parsed_lines(lines).filter(~F.col("_overlong")).drop("line", "_overlong")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered text lines of the CSV files in a folder, as the landed table holds them.

    A file's modification time stands for its landing. Spark may read a large file in
    several blocks, so lines are numbered by block and then by place within it. It drops a
    byte-order mark, and carriage returns before line feeds.
    """
    text = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy(*DELIVERY).orderBy("_block", "_place")
    return text.select(*DELIVERY, F.row_number().over(in_file).cast("bigint").alias("line_no"), "line")


def file_checksums(lines: DataFrame) -> DataFrame:
    """SHA-256 and line count of each delivered file (its lines in order, each followed by
    a line feed). A hash is sequential, so each delivery is hashed by one task, streaming."""
    columns = ["file_name", "landed_at", "lineas", "sha256"]

    def sha256_of_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Lines arrive sorted by delivery and line number; each delivery is hashed
        # incrementally, so memory stays at one Arrow batch however large a file is.
        key, digest, count, out = None, None, 0, []
        for pdf in batches:
            for f, t, line in zip(pdf["file_name"], pdf["landed_at"], pdf["line"]):
                if (f, t) != key:
                    if key is not None:
                        out.append((key[0], key[1], count, digest.hexdigest()))
                    key, digest, count = (f, t), hashlib.sha256(), 0
                digest.update(line.encode("utf-8"))
                digest.update(b"\n")
                count += 1
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if key is not None:
            yield pd.DataFrame([(key[0], key[1], count, digest.hexdigest())], columns=columns)

    ordered = lines.select(*DELIVERY, "line_no", "line").repartition(*DELIVERY).sortWithinPartitions(*DELIVERY, "line_no")
    return ordered.mapInPandas(sha256_of_sorted, "file_name string, landed_at timestamp_ntz, lineas bigint, sha256 string")


def redelivered_files(checksums: DataFrame) -> DataFrame:
    """Files landed more than once, and whether every landing has the same content."""
    return (
        checksums.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("entregas"),
            F.min("landed_at").alias("primera"),
            F.max("landed_at").alias("ultima"),
            (F.count_distinct("sha256") == 1).alias("identicas"),
        )
        .filter(F.col("entregas") >= 2)
    )
