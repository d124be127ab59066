"""Repair of rows rejected for a mistyped citizen ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialtrust.config import CLASSES, EXAMS, FeedSpec
from vialtrust.functions import norm_lower, parse_date, strip_ws

# What tells rows of one citizen and day apart in each feed; licence updates have nothing.
KINDS = {CLASSES.name: "clase", EXAMS.name: "tipo_examen"}


def repaired_id(raw: Column | str) -> Column:
    """The number in a mistyped ID: without outer white space and a final '.0', it must hold
    exactly one run of digits ('x7', '-7' and '7.0' give 7; '7-8' and 'abc' give null)."""
    digits = F.regexp_extract_all(F.regexp_replace(strip_ws(raw), r"\.0$", ""), F.lit("([0-9]+)"))
    return F.when(F.size(digits) == 1, F.get(digits, F.lit(0)).try_cast("bigint"))


def _facts(rows: DataFrame, spec: FeedSpec) -> tuple[Column, Column]:
    kind = norm_lower(KINDS[spec.name]) if spec.name in KINDS else F.lit(None).cast("string")
    return parse_date(spec.date_column).alias("fecha_date"), kind.alias("_kind")


def recovered_rows(rejected: DataFrame, accepted: DataFrame, citizens: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected rows whose repaired ID belongs to a known citizen. `aporta` tells whether
    the feed has no accepted row of that citizen, day and kind yet.

    `accepted` may hold repeated rows. They are reduced to distinct facts before the
    join, so a placeholder ID adds one row for each day and kind.
    """
    repaired = rejected.select(
        F.lit(spec.name).alias("_source"), "_row_seq", F.col("ID_ciudadano").alias("id_crudo"),
        repaired_id("ID_ciudadano").alias("ID_ciudadano"), *_facts(rejected, spec),
    )
    found = repaired.join(citizens, "ID_ciudadano", "left_semi")
    known = accepted.select("ID_ciudadano", *_facts(accepted, spec)).distinct().withColumn("_known", F.lit(True))
    same = (
        (found["ID_ciudadano"] == known["ID_ciudadano"])
        & (found["fecha_date"] == known["fecha_date"])
        & found["_kind"].eqNullSafe(known["_kind"])
    )
    return found.join(known, same, "left").select(
        "_source", "_row_seq", "id_crudo", found["ID_ciudadano"], found["fecha_date"],
        (found["fecha_date"].isNotNull() & F.col("_known").isNull()).alias("aporta"),
    )
