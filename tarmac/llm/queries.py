"""Corpus jobs ``(spark, data_dir) -> DataFrame``: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    collocations,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    manifest,
    mixing,
    near_dedup,
    quality,
    toxicity,
    vector_dedup,
)
from tarmac.sources.tables import read_table


def held_out(folds: int, fold: int) -> Column:
    """True for the documents that a model must not learn from: one of ``folds`` parts by a checksum of the identifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its near duplicates."""
    return near_dedup.find_near_copies(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with identical texts; the largest identifier of each group stays."""
    return exact_dedup.find_exact_copies(read_table(spark, data_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources of the documents to their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("repeats")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop from every document the lines that at least ten documents share; texts are returned as digests."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold passages of the benchmark."""
    return decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    found = language_id.identify_languages(read_table(spark, data_dir, "documents"), learn=~held_out(3, 1))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labels of four fifths of them."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, labels).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document's toxicity, learning from the labels of four fifths of them."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels).withColumn("held_out", held_out(5, 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every embedding vector with its near duplicates."""
    return vector_dedup.find_near_vectors(read_table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest of the whole table, a seventh of them after a change.

    The change adds 1 to ``n_chars``, so these documents must fail unless they have none.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    true, false = (manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")])
                   for n in (F.col("n_chars"), F.col("n_chars") + 1))
    proven = manifest.prove_rows(docs.withColumn("_changed_leaf", F.when(changed, false)), true, keep=["_changed_leaf"])
    found = proven.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                          manifest.fold_path(F.coalesce("_changed_leaf", "leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))
