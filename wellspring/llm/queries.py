"""Jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.collocations import collocations, top_collocations
from wellspring.llm.decontamination import find_leaks
from wellspring.llm.exact_duplicates import mark_exact_duplicates
from wellspring.llm.language_id import identify_languages, learn_languages
from wellspring.llm.line_chunks import remove_repeated_chunks
from wellspring.llm.lm_scoring import score_documents
from wellspring.llm.mixing import mix_sources
from wellspring.llm.near_duplicates import near_duplicate_groups
from wellspring.llm.quality_rules import STATISTICS, judge_quality
from wellspring.llm.repeated_passages import remove_repeated_passages
from wellspring.llm.toxicity import learn_toxicity, tag_toxicity
from wellspring.llm.warc import read_pages, write_pages
from wellspring.session import work_dir

#: Sources that make up the ``web`` domain; all others are ``curated``.
WEB_SOURCES = [f"src{k}" for k in range(10)]
#: Weight of a node among its siblings; what is not listed weighs 1.
MIXTURE = {("web",): 2.0, ("curated",): 1.0, ("web", "en"): 3.0, ("curated", "en"): 2.0}
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A document's place in one of ``divisor`` folds, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def domain_of_source() -> Column:
    return F.when(F.col("source").isin(WEB_SOURCES), "web").otherwise("curated")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item found in a document, one row per document and item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, table(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document has."""
    return remove_repeated_chunks(table(spark, folder, "documents").select("doc_id", "text"))


def conversational_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the conversations rather than the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(docs, table(spark, folder, "conversations")).drop("text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the one that stays of all with the same text."""
    return mark_exact_duplicates(table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages and list the records read back from the archives."""
    archives = write_pages(table(spark, folder, "pages"), work_dir(spark, "archives"))
    return read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out")
    learned = learn_languages(docs.where(id_remainder(5) != 0))
    found = identify_languages(docs.select("doc_id", "text", held_out), learned)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word triples agree in at least nine of ten."""
    return near_duplicate_groups(table(spark, folder, "documents"), n=3, percent=90)


def passage_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    learnable = id_remainder(4) != 2
    model = learn_toxicity(docs.where(learnable), table(spark, folder, "labels").where(learnable))
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out")
    tagged = tag_toxicity(docs.select("doc_id", "text", held_out), model)
    return tagged.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_words")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus's words, drawn to the target mixture of sources."""
    mixed = mix_sources(table(spark, folder, "documents"), domain_of_source(), MIXTURE)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    judged = judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to five words."""
    return top_collocations(collocations(table(spark, folder, "documents")))
