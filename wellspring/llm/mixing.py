"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree of domains, languages and sources. At every node the
children share its budget by weight. A child that can't use its share (all its text,
repeated for at most a number of epochs) takes what it can, and its siblings share the
rest; only what a whole subtree lacks moves to the siblings one level higher.

A source's share is then taken as a prefix of its seeded epochs: each epoch orders the
source's documents by a hash of seed, epoch and id, whole epochs are taken while the
share lasts, and the last one is cut where the tokens run out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.frames import written
from wellspring.operators.joins import broadcast_if_small

LEVELS = ["domain", "lang", "source"]
#: An epoch's order is cut into this many ranges, to find the cut without sorting a source.
RANGES = 4096


def _weight(weights: Mapping[tuple[str, ...], float], depth: int) -> Column:
    """Weight of a node among its siblings; a node without a stated weight has 1."""
    listed = {path: w for path, w in weights.items() if len(path) == depth}
    if not listed:
        return F.lit(1.0)
    pairs = [x for path, w in listed.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w)))]
    return F.coalesce(F.create_map(*pairs)[F.concat_ws("\x1f", *LEVELS[:depth])], F.lit(1.0))


def allocate(supply: DataFrame, budget: Column, weights: Mapping[tuple[str, ...], float], max_epochs: int) -> DataFrame:
    """Tokens to take from each leaf: ``supply`` with columns ``capacity`` and ``share``.

    ``supply`` has one row per leaf (``domain, lang, source, tokens``) and ``budget`` is an
    expression over it. Siblings are ordered by capacity per weight: those that run out
    come first, and the level at which the others settle is the largest one seen.
    """
    nodes = supply.withColumn("capacity", F.col("tokens") * F.lit(max_epochs)).withColumn("share", budget.cast("double"))
    for depth in (1, 2, 3):
        path, parent = LEVELS[:depth], LEVELS[: depth - 1]
        level = nodes.groupBy(*path).agg(F.sum("capacity").cast("double").alias("room"), F.first("share").alias("parent_share")).withColumn("weight", _weight(weights, depth)).where("weight > 0 AND room > 0")
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        level = level.withColumn("rate", (F.col("parent_share") - before) / rest)
        settled = F.max("rate").over(Window.partitionBy(*parent))
        shares = level.select(*path, F.least("room", settled * F.col("weight")).alias("share"))
        nodes = nodes.drop("share").join(shares, path)
    return nodes


def mix_sources(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[tuple[str, ...], float],
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Documents drawn to the target weights, with ``domain``, ``n_tokens`` and ``epoch``.

    :param docs: documents with ``doc_id, text, lang, source``; all columns are returned,
        except that columns named ``domain``, ``n_tokens`` or ``epoch`` are replaced
    :param domain: expression for a document's domain
    :param weights: weight of a node among its siblings, by its path, such as
        ``("web",)``, ``("web", "en")`` or ``("web", "en", "news")``; others weigh 1, and
        a weight of 0 leaves a subtree out
    :param budget_share: tokens to draw, as a share of all tokens there are
    :param max_epochs: how often a document may be drawn at most

    A token is a run of characters other than ASCII white space. A document drawn in
    several epochs has one row for each. Null domains, languages and sources form nodes
    named ``unknown``. Documents without a token are never drawn. Rows that repeat an id
    and text are drawn one by one.
    """
    names = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    leaf = {f"leaf_{k}": F.coalesce(v.cast("string"), F.lit("unknown")) for k, v in names.items()}
    keep = [c for c in docs.columns if c not in ("domain", "n_tokens", "epoch")]
    # Written once: the sums below then read a few narrow columns, not the texts.
    counted = written(docs.withColumns({**leaf, "leaf_tokens": F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long"), "leaf_text": F.xxhash64("text")})).where("leaf_tokens > 0")
    keys = list(leaf)
    supply = counted.groupBy(*keys).agg(F.sum("leaf_tokens").alias("tokens")).withColumnsRenamed(dict(zip(keys, LEVELS)))
    total = supply.agg(F.sum("tokens").alias("all_tokens"))
    plan = allocate(supply.join(F.broadcast(total)), F.col("all_tokens") * F.lit(budget_share), weights, max_epochs)
    tokens = F.col("tokens")
    plan = plan.select(
        *[F.col(level).alias(key) for level, key in zip(LEVELS, keys)],
        F.floor(F.col("share") / tokens).cast("int").alias("full_epochs"),
        (F.floor("share") - F.floor(F.col("share") / tokens) * tokens).cast("long").alias("last_tokens"),
    )
    plan = broadcast_if_small(plan, materialize=True)

    order = F.xxhash64(F.lit(seed), F.col("full_epochs"), F.col("doc_id"), F.col("leaf_text"))
    placed = counted.join(plan, keys).withColumn("leaf_order", order).withColumn("leaf_range", F.shiftright("leaf_order", 52).cast("int"))
    sums = placed.groupBy(*keys, "leaf_range", "last_tokens").agg(F.sum("leaf_tokens").alias("range_tokens"))
    running = F.sum("range_tokens").over(Window.partitionBy(*keys).orderBy("leaf_range"))
    cuts = (
        sums.withColumn("running", running)
        .where("running > last_tokens")
        .groupBy(*keys)
        .agg(F.min("leaf_range").alias("cut_range"), F.min_by(F.col("last_tokens") - F.col("running") + F.col("range_tokens"), "leaf_range").alias("cut_tokens"))
    )
    cut = placed.join(broadcast_if_small(cuts, materialize=True), keys, "left").withColumn("cut_range", F.coalesce("cut_range", F.lit(RANGES)))
    outside = cut.where("leaf_range <> cut_range").withColumn("in_last", F.col("leaf_range") < F.col("cut_range"))
    so_far = F.sum("leaf_tokens").over(Window.partitionBy(*keys).orderBy("leaf_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = cut.where("leaf_range = cut_range").withColumn("in_last", so_far <= F.col("cut_tokens"))
    drawn = outside.unionByName(inside).withColumn("copies", F.col("full_epochs") + F.col("in_last").cast("int")).where("copies > 0")
    return drawn.select(*keep, F.col("leaf_domain").alias("domain"), F.col("leaf_tokens").alias("n_tokens"), F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
