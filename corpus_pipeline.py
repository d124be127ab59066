"""Turns raw documents into token files for training, in five stages.

Each stage takes what the one before it kept. The first four drop documents and leave the
columns as they are; the last writes token files and returns one row for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrust.llm.decontamination import contamination
from vialtrust.llm.jaccard import similar_documents
from vialtrust.llm.mixing import mix_documents, text_form
from vialtrust.llm.quality import fit_quality, labelled_texts, quality_score
from vialtrust.llm.queries import GOOD_ENOUGH, table, tokenizer_file
from vialtrust.llm.storage import joined, shared_folder, stored
from vialtrust.llm.token_files import read_token_files, write_token_files

#: Share of the tokens left by the filters that the mixture keeps.
MIXED_SHARE = 0.8
#: Column that tells rows apart within a stage, also where ids repeat or are missing.
ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ROW, written together with the rows so that every later read sees the same keys."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = fit_quality(labelled_texts(docs, table(spark, sf_dir, "labels")))
    return docs.where(quality_score("text", weights) >= GOOD_ENOUGH)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, if any has an id."""
    rows = with_row_keys(docs)
    groups = similar_documents(rows, ROW).join(rows.select(ROW, "doc_id"), ROW)
    groups = stored(groups.select(ROW, "doc_id", "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    copies = stored(groups.join(kept.select(ROW), ROW, "left_anti").select(ROW), "copies")
    return joined(rows, copies, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exactly the rows that hold benchmark text."""
    rows = with_row_keys(docs)
    judged = contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    found = stored(judged.where("contaminated").select(F.col("doc_id").alias(ROW)), "contaminated")
    return joined(rows, found, ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target shares of sources, languages and forms."""
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))}
    return mix_documents(docs, keys, tokenizer_file("word_bpe_49k.json"), MIXED_SHARE).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and list where each document's tokens are."""
    manifest = write_token_files(docs, shared_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(manifest).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
