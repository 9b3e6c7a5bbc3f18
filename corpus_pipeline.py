"""Turns raw documents into a training corpus, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the source tables. Its result is written and read again, so a lost executor or a failed stage
costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyaltylens.llm import contamination, lines, mixing, near_duplicates, rules
from loyaltylens.llm.text import read
from loyaltylens.session import store


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that a quality rule rejects; the rules are learned from ``labels``."""
    return rules.keep_good(docs, rules.fit_rules(docs, read(spark, data_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes long lines that at least five documents share from all but one of them."""
    return lines.remove_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to at least 80 %."""
    return near_duplicates.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of ``benchmark`` items, and leaves out documents that consist mostly of them."""
    return contamination.remove_passages(docs, read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents for flatter source and language shares; ``copies`` says how often to use each."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus that all stages together make of ``documents``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs
