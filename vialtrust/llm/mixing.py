"""Mixing documents to target shares of sources, languages and topics.

The tokens of the corpus are summed over each combination of these keys. Iterative
proportional fitting then scales the sums until every key's totals match their targets,
never taking more tokens than a combination has. A document is kept with the probability
that its combination came out with, decided by a hash of its id, so the same documents are
drawn again on every run.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vialtrust.llm.storage import joined, stored
from vialtrust.llm.token_files import encoded, encoder

#: Rounds of scaling; each visits all keys once.
ROUNDS = 8
#: Share of all tokens to keep.
KEPT_SHARE = 0.5
#: How far targets lean to the natural shares: 1 keeps them, 0 makes all values equal.
TEMPERATURES = {"source": 0.0, "lang": 0.7, "topic": 0.7}
NONE = ""


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Number of ids that the tokenizer in file `tokenizer` gives a text; 0 for a null."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in encoded(encoder(tokenizer), texts)], pa.int64())

    return F.arrow_udf(count, LongType())(text)


def text_form(text: Column) -> Column:
    """A coarse topic from the form of a text: licence, contact, table or prose."""
    lower = F.lower(text)
    return (
        F.when(lower.contains("license") | lower.contains("all rights reserved"), "licence")
        .when(text.contains("@"), "contact")
        .when(text.contains(" | "), "table")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, key: str, temperature: float) -> DataFrame:
    """Target shares of a key's values: natural shares to the power of `temperature`."""
    totals = cells.groupBy(key).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("share"))
    whole = totals.agg(F.sum("share")).first()[0]
    return totals.select(key, (F.col("share") / F.lit(whole)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], kept_share: float = KEPT_SHARE) -> DataFrame:
    """Scale `cells` (keys and tokens) to the target shares and add `probability`.

    `targets` maps each key to a table of its values and their `share` of the result. A
    value without a target is dropped. Where a combination has too few tokens, all of it is
    kept and the others make up for it as far as the targets allow.
    """
    budget = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {key: stored(table, "targets") for key, table in targets.items()}
    current = cells.withColumn("kept", F.col("tokens") * F.lit(kept_share))
    for _ in range(ROUNDS):
        for key, table in wanted.items():
            # A sum joined back would double the plan with each key.
            factor = F.col("share") * budget / F.sum("kept").over(Window.partitionBy(key))
            current = current.join(table, key).withColumn("factor", factor).withColumn(
                "kept", F.least(F.col("tokens").cast("double"), F.col("kept") * F.col("factor"))
            ).select(cells.columns + ["kept"])
        current = stored(current, "cells")
    return current.withColumn("probability", F.col("kept") / F.col("tokens")).drop("kept")


def mix_documents(
    documents: DataFrame,
    keys: Mapping[str, Column],
    tokenizer: str,
    kept_share: float = KEPT_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample documents so that tokens meet the tempered targets of each key.

    `keys` gives an expression for each name in TEMPERATURES, and `tokenizer` the file of
    the tokenizer whose ids are counted, once for each document. Returns all columns of the
    documents kept, and `mix`, a struct of the keys, n_tokens and the probability. Nulls in
    a key are a value of their own. Null and blank texts carry no tokens and are left out.
    Rows that repeat an id are kept or dropped together if their keys agree. An empty table
    gives an empty result.
    """
    values = {key: F.coalesce(value, F.lit(NONE)) for key, value in keys.items()}
    content = F.xxhash64(id_column, text_column, *values.values()).alias("content")
    counted = stored(
        documents.select(
            content,
            F.xxhash64(F.col(id_column), F.lit("mix")).alias("draw"),
            count_tokens(F.col(text_column), tokenizer).alias("n_tokens"),
            *(value.alias(key) for key, value in values.items()),
        ),
        "counted",
    ).where("n_tokens > 0")
    cells = stored(counted.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")), "tokens")
    rates = rake(cells, {key: tempered_targets(cells, key, TEMPERATURES[key]) for key in keys}, kept_share)
    drawn = F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)
    kept = joined(counted, rates, list(keys)).where(drawn < F.col("probability"))
    mixed = kept.select("content", F.struct(*keys, "n_tokens", "probability").alias("mix"))
    chosen = stored(mixed.dropDuplicates(["content"]), "chosen")
    return joined(documents.select(F.struct("*").alias("row"), content), chosen, "content").select("row.*", "mix")
