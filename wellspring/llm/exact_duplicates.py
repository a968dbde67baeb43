"""Exact duplicates by content sort.

Texts count as equal when they are identical without ASCII white space. The rows are
range-partitioned by that content, with split points that Spark samples from the data,
and sorted, so equal texts become neighbours and are compared in full.

A text that fills a large share of the rows must not end in one task. The split points
therefore also fall between salts of one text: each salt settles its own best row, and
only those few rows per text meet afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.frames import row_key, written

SALTS = 256


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chars``, one row per
    input row. Of equal texts the longest original (in characters) stays, then the
    smallest ``doc_id``; a null id comes last. A null text counts as empty, and all empty
    texts are equal. Of rows that repeat both id and text exactly one is kept. Other
    columns are ignored.
    """
    return _marked(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "n_chars")


def _marked(docs: DataFrame, *ties: str) -> DataFrame:
    """The marks with the columns ``ties``, which order rows of equal length and id."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.regexp_replace(text, r"[ \t-\r]+", "").alias("content"),
        F.length(text).cast("long").alias("n_chars"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        *ties,
    )
    best_first = [F.desc("n_chars"), F.asc_nulls_last("doc_id"), *ties]
    neighbours = Window.partitionBy("content", "salt")
    sorted_rows = rows.repartitionByRange("content", "salt").select(
        "doc_id",
        "n_chars",
        "salt",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(neighbours.orderBy(best_first)).alias("place"),
        F.count("*").over(neighbours).alias("equal_rows"),
        *ties,
    )
    marks = written(sorted_rows)

    text_rows = Window.partitionBy("text_sha256")
    leaders = marks.where("place = 1").select(
        "text_sha256",
        "salt",
        F.first("doc_id").over(text_rows.orderBy(best_first)).alias("keep_id"),
        (F.row_number().over(text_rows.orderBy(best_first)) == 1).alias("leads"),
        F.sum("equal_rows").over(text_rows).alias("group_size"),
    )
    kept = (F.col("leads") & (F.col("place") == 1)).alias("kept")
    return marks.join(leaders, ["text_sha256", "salt"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256", "n_chars", *(marks[c] for c in ties))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that :func:`mark_exact_duplicates` keeps, with all their columns.

    Each row is judged by its own text, whether its ``doc_id`` is missing, repeats or not.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key().alias("row_key"))
    kept = _marked(docs.withColumn("row_key", row_key()), "row_key").where("kept").select("row_key")
    # Identical rows share a key. All but one go before the join, in each task first.
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    single = rows.withColumn("place", place).where("place = 1")
    return single.join(kept, "row_key", "left_semi").select("doc.*")
