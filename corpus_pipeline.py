"""Prepare a text corpus for language model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last adds how often each is taken.  Between
stages the documents are written to the shared folder and read again, so a
lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from tarmac.session import Stages
from tarmac.sources.tables import read_table


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language and name the language of those that lack it."""
    return language_id.keep_languages(docs)


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each identical text."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest identifier."""
    return near_dedup.drop_near_copies(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents, and how often each is taken, with which sources reach their target weights."""
    return mixing.take_mix(docs)


STAGES = [
    ("language identification", language_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("benchmark decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    stages = Stages(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = stage(spark, docs, data_dir)
        if number == len(STAGES):
            return kept
        docs = stages.land(kept)
    return docs
