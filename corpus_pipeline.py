"""Preparation of a training corpus, from raw documents to a mixture of sources.

Every stage takes the documents that the one before it kept and is written as a table
under the session's checkpoint folder. ``python corpus_pipeline.py TABLES OUT`` runs it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import queries
from wellspring.llm.decontamination import find_leaks
from wellspring.llm.exact_duplicates import drop_exact_duplicates
from wellspring.llm.frames import written
from wellspring.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from wellspring.llm.mixing import mix_sources
from wellspring.llm.near_duplicates import drop_near_duplicates

#: A document is in a foreign language when no learned one has this share of its n-grams.
LEAST_COVERAGE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a determinable language; fill in a missing ``lang``.

    Where no document has a ``lang`` to learn from, all texts with a letter stay.
    """
    learned = learn_languages(docs)
    if not learned.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, learned, LEAST_COVERAGE).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item."""
    found = find_leaks(docs, queries.table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the target mixture of sources."""
    return mix_sources(docs, queries.domain_of_source(), queries.MIXTURE)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_duplicates),
    ("near deduplication", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
