"""Document fingerprints whose likeness estimates the generalised Jaccard similarity.

A text is a set of weighted terms: its runs of five words, weighted by how often they
occur. Consistent weighted sampling draws for each term, from hashes of the term alone, two
gamma variables and a uniform one. They give the term a rank that depends on its weight in
such a way that two texts agree on the lowest-ranked term, and on its weight class, with a
probability equal to their generalised Jaccard similarity.

The occurrences of a term are dealt into cells in turn, from a cell that its hash picks, so
a term that is repeated weighs in many cells. Each cell ranks its terms by the occurrences
that it got and keeps the lowest. One pass over the terms thus fills the whole fingerprint,
where independent samples would rank every term anew for each of them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CELLS = 64
EMPTY = "----"
_NO_MARK = (1 << 16) - 1


def _terms(text: Column) -> Column:
    """Words of a text between ASCII blanks, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[ \t\n\x0B\f\r]+"), lambda word: word != "")


def _shingles(words: str) -> Column:
    """Hashes of all runs of SHINGLE_WORDS words; a shorter text is one run, a blank one a null."""
    runs = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(runs, lambda _, i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS))))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array(F.lit(None).cast("long")))


def _uniform(seed: int) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 that depend on the term and the cell only."""
    drawn = F.xxhash64(F.col("term"), F.col("cell"), F.lit(seed))
    scale = float(1 << 31)
    return (
        (drawn.bitwiseAND(F.lit((1 << 31) - 1)) + 0.5) / scale,
        (F.shiftrightunsigned(drawn, 33) + 0.5) / scale,
    )


def partitions(spark: SparkSession) -> int:
    """Partitions for texts whose every word becomes a row: four times the usual number."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def fingerprints(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_columns: Sequence[str] = ("text",),
    distributed: bool = False,
) -> DataFrame:
    """Fingerprint one or several text columns.

    Returns the id column and, for each text column, `<column>_fingerprint`: CELLS groups
    of four characters. Equal texts have equal fingerprints. Null, empty and blank texts
    have only empty cells. Rows that repeat id and texts give one row; other columns are
    not read. With `distributed`, rows are taken to be partitioned by id already, as after
    a join on it, and texts are not shuffled again.
    """
    rows = documents if distributed else documents.repartition(partitions(documents.sparkSession), id_column)
    texts = F.explode(F.array(*(F.struct(F.lit(k).alias("which"), F.col(name).alias("text")) for k, name in enumerate(text_columns))))
    version = F.shiftleft(F.xxhash64(*text_columns), 8) + F.col("t.which")
    rows = rows.select("*", texts.alias("t")).select(F.col(id_column).alias("id"), version.alias("version"), "t.text")
    words = rows.select("id", "version", _terms(F.col("text")).alias("words"))
    terms = words.select("id", "version", F.explode(_shingles("words")).alias("term"))
    counted = terms.groupBy("id", "version", "term").agg(F.count("*").alias("count"))
    turns = F.sequence(F.lit(0), F.least(F.col("count"), F.lit(CELLS)).cast("int") - 1)
    first = F.coalesce(F.shiftright("term", 7), F.lit(0))
    weighted = counted.select("*", F.explode(turns).alias("turn")).select(
        "id", "version", "term",
        (first + F.col("turn")).bitwiseAND(F.lit(CELLS - 1)).cast("int").alias("cell"),
        F.shiftright(F.col("count") - F.col("turn") + (CELLS - 1), CELLS.bit_length() - 1).alias("weight"),
    )

    (a, b), (c, d), (beta, _) = _uniform(1), _uniform(2), _uniform(3)
    ranked = (
        weighted.withColumn("r", -F.log(a * b)).withColumn("beta", beta)
        .withColumn("level", F.floor(F.log("weight") / F.col("r") + F.col("beta")))
        .withColumn("rank", F.log(-F.log(c * d)) - F.col("r") * (F.col("level") - F.col("beta") + 1))
    )
    # The rank, as a whole number, stands above the 16 bits of the mark, so that the cell's
    # choice is a plain minimum.
    mark = F.when(F.col("term").isNull(), F.lit(_NO_MARK)).otherwise(F.pmod(F.xxhash64("term", "level"), F.lit(_NO_MARK)))
    rank = F.when(F.col("term").isNull(), 0.0).otherwise(F.col("rank"))
    packed = F.shiftleft(((rank + 512) * float(1 << 36)).cast("long"), 16) + mark
    cells = (
        ranked.groupBy("id", "version", "cell")
        .agg(F.pmod(F.min(packed), F.lit(1 << 16)).alias("mark"))
        .withColumn("mark", F.when(F.col("mark") == _NO_MARK, EMPTY).otherwise(F.lower(F.lpad(F.hex("mark"), 4, "0"))))
    )
    which = F.col("version").bitwiseAND(F.lit(255))
    found = cells.groupBy("id", F.shiftright("version", 8)).agg(
        *(
            F.map_from_entries(F.collect_list(F.when(which == k, F.struct("cell", "mark")))).alias(f"cells{k}")
            for k in range(len(text_columns))
        ),
    )
    return found.select(
        F.col("id").alias(id_column),
        *(_joined_cells(f"cells{k}").alias(f"{name}_fingerprint") for k, name in enumerate(text_columns)),
    )


def _joined_cells(cells: str) -> Column:
    every = F.sequence(F.lit(0), F.lit(CELLS - 1))
    marks = F.transform(every, lambda cell: F.coalesce(F.element_at(F.col(cells), cell), F.lit(EMPTY)))
    return F.array_join(marks, "")


def likeness(first: Column, second: Column) -> Column:
    """Estimated similarity of two texts, from 0 to 1: the share of cells that agree, among
    those that either text fills. Two texts without words are alike."""
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(CELLS - 1)),
        lambda k: F.struct(first.substr(k * 4 + 1, F.lit(4)).alias("a"), second.substr(k * 4 + 1, F.lit(4)).alias("b")),
    )
    filled = F.filter(cells, lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
    same = F.filter(filled, lambda x: x["a"] == x["b"])
    return F.when(first == second, 1.0).otherwise(F.size(same) / F.greatest(F.size(filled), F.lit(1)))
