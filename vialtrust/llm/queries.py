"""The corpus operators applied to whole tables, one function for each result.

`base_dir` holds the tables as `<name>.parquet`. Tokenizer files come from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrust.llm.decontamination import contamination
from vialtrust.llm.divergence import source_divergence
from vialtrust.llm.jaccard import similar_documents
from vialtrust.llm.language import fit_languages, language, read_pieces
from vialtrust.llm.main_text import extract_main_text
from vialtrust.llm.mixing import mix_documents, text_form
from vialtrust.llm.quality import fit_quality, labelled_texts, quality_score
from vialtrust.llm.repeated_lines import drop_repeated_lines
from vialtrust.llm.resampling import resample
from vialtrust.llm.storage import shared_folder
from vialtrust.llm.token_files import read_token_files, write_token_files

#: Documents from this score on are good enough to train on.
GOOD_ENOUGH = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to equal shares of sources and tempered shares of languages and forms."""
    documents = table(spark, base_dir, "documents")
    keys = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))}
    return mix_documents(documents, keys, tokenizer_file("word_bpe_49k.json")).select("doc_id", "mix.*")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each."""
    manifest = write_token_files(
        table(spark, base_dir, "documents"), shared_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    )
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    judged = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    items = F.col("item_ids")
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    weights = fit_quality(labelled_texts(documents, labels))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return similar_documents(table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))), pieces)
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document after lines shared by three or more were left in one of them."""
    return drop_repeated_lines(table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), percent=10)


def source_word_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(table(spark, base_dir, "documents"))
