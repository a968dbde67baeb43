"""Shared DataFrame steps: tables written between steps, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.session import work_dir

#: Spark then deletes a query's shuffle files when it ends, not when their DataFrame is
#: garbage-collected; a job of many steps would otherwise hold them all.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Keys with more than this part of the rows are dealt to ``SPREAD`` tasks by a join.
HEAVY_SHARE = 1000
SPREAD = 64


def written(df: DataFrame, batch_bytes: str | None = None) -> DataFrame:
    """The rows, computed once and kept as a table under the shared checkpoint folder.

    A table rather than ``checkpoint()``: in a loop, the constraints that a checkpoint
    carries along make each round's planning longer than the last.

    ``batch_bytes`` bounds the Arrow batches that Python functions get meanwhile.
    """
    path, conf = work_dir(df.sparkSession, "step"), df.sparkSession.conf
    settings = {CLEAN_SHUFFLES: "true"} | ({BATCH_BYTES: batch_bytes} if batch_bytes else {})
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key of a row's ``doc_id`` and text, never null; ids may be missing or repeat."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    return F.unhex(F.sha2(F.concat_ws("\n", doc_id, F.coalesce("text", F.lit(""))), 256))


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added while the DataFrame has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column's name as an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with a lookup that has each key once, with its number of rows as ``n``.

    A key that holds more than one in ``HEAVY_SHARE`` of the rows is dealt to many tasks.
    There can't be more such keys than that, so their list is small enough to broadcast.
    """
    least = (lookup.agg(F.sum("n")).first()[0] or 0) // HEAVY_SHARE
    copies = F.when(F.col("n") > max(least, 1), F.lit(SPREAD)).otherwise(1)
    heavy = lookup.where(F.col("n") > max(least, 1)).select(*keys, F.lit(SPREAD).alias("spread"))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "spread"), F.lit(0)).cast("int")
    dealt = rows.join(F.broadcast(heavy), keys, "left").withColumn("spread", part)
    copied = lookup.select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("spread")).drop("n")
    return dealt.join(copied, [*keys, "spread"]).drop("spread")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list ``(a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node reachable; nodes should be hashes, so that their
    order says nothing about the edges. Every round merges each node into its smallest
    neighbour and keeps the edges between what is left, so both shrink by a factor from
    round to round. At the end the merges are followed from the last round to the first.
    """
    both_ways = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = written(edges.where("a <> b").select(both_ways).distinct())
    merges = []
    while not links.isEmpty():
        merges.append(written(links.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))))
        ends = [merges[-1].select(F.col("node").alias(end), F.col("component").alias(f"{end}_into")) for end in ("a", "b")]
        merged = links.join(ends[0], "a").select("a_into", "b").distinct().join(ends[1], "b")
        links = written(merged.where("a_into <> b_into").select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = merges.pop()
    while merges:
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        labels = written(merges.pop().join(onward, "component", "left").select("node", F.coalesce("onward", "component").alias("component")))
    return labels


def append_columns(docs: DataFrame, fields: StructType, prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """The rows with columns computed from Arrow batches; columns of those names are replaced.

    ``prepare`` runs once in each task and returns the function applied to its batches.
    """
    kept = docs.select([c for c in docs.columns if c not in fields.names])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, batch = prepare(), None
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], [*batch.schema.names, *fields.names])
        # Spark keeps the worker for later tasks, beside whatever else the executor then runs.
        del batch
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(convert, StructType([*kept.schema.fields, *fields.fields]))
