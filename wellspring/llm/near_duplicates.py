"""Near-duplicate documents: Jaccard similarity join of word n-gram sets.

Two documents link when the Jaccard similarity of their sets of word n-grams
(shingles) reaches a threshold; linked documents form components.

Candidates come from an exact pigeonhole rule. Sets that link differ in at most ``d``
shingles, so of more than ``d`` hash segments of the two sets at least one is identical.
Each set therefore sends out one key per segment, and only sets that share a key can link.
A segment holds several shingles, so documents that merely share a common passage do
not meet.

Sets that link have more than one key in common, unless they are small. A set can therefore
leave out some of its keys, and it leaves out the most common ones. Phrases found in many
documents would otherwise chain most of a corpus into one family of candidates.

Empty segments send no key. A set with so few others that ``d`` differences can reach
them all also sends its first shingles in hash order, so many that two such sets that
link have one in common. This concerns short texts, and few others.

Each family of candidates is joined by signature trees. A tree's leaves are documents
with a bitmap of their shingles; an inner node holds the OR of its children's bitmaps
and their range of set sizes. Two trees are walked together: a pair of nodes is left
out when the largest overlap that their bitmaps and sizes permit is too small, or when
all their documents are linked already. Large families are cut into blocks, and each task
joins two blocks.

Bitmaps are small, so they are joined first. That leaves much smaller families, of
documents whose bitmaps allow a link; only their texts are moved and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.frames import components, row_key, written
from wellspring.llm.words import LOWER, blocks, grams, mix

#: Width of the bitmaps in a tree.
BITS = 2048
FANOUT = 8
BLOCK_DOCS = 1024
#: Sets of up to this much larger size share the number of segments.
CLASS_RATIO = 1.5
#: Sets keys of single shingles apart from those of segments.
_FIRST = 0x5851F42D4C957F2D


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of n-word shingles; a shorter text is one shingle."""
    return np.unique(grams(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of the size classes, and for each class its number of segments.

    A pair belongs to the class of its smaller set, of size s. The larger set has at
    most ``s * 100 / percent`` shingles, and the two differ in at most
    ``(100 - percent) / percent * s`` of them. A tenth more segments than that needs
    make up for empty ones.
    """
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    lower = np.array(bounds, np.int64)
    differing = (lower[1:] - 1) * (100 - percent) // percent
    return lower, differing + differing // 10 + 1


def _cut_segments(shingles: np.ndarray, percent: int, lower: np.ndarray, segments: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each size class in which the set may meet another: the class, the segment of each
    shingle, where segments start, and how many of them a linked set has unchanged at least."""
    size = len(shingles)
    own = int(np.searchsorted(lower, size, "right")) - 1
    least = int(np.searchsorted(lower, -(-size * percent // 100), "right")) - 1
    for k in range(least, own + 1):
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments[k])) >> np.uint64(32)
        cut = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        yield k, segment, cut, len(cut) - min(size, int(lower[k + 1]) - 1) * (100 - percent) // percent


def segment_keys(shingles: np.ndarray, percent: int, lower: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """One key per hash segment, for each size class in which the set may meet another.

    Where differences may reach all segments that aren't empty, first shingles are keys too.
    """
    size = len(shingles)
    keys, reachable = [], False
    for k, segment, cut, unchanged in _cut_segments(shingles, percent, lower, segments):
        content = np.add.reduceat(mix(shingles), cut)
        keys.append(mix(content + mix(segment[cut] * np.uint64(2**20) + np.uint64(k))))
        reachable |= unchanged <= 0
    if reachable:
        # A linked set has at least ``percent`` of this one's shingles.
        keys.append(mix(shingles[: size + 1 - -(-size * percent // 100)] ^ np.uint64(_FIRST)))
    return np.concatenate(keys)


def spare_keys(shingles: np.ndarray, percent: int, lower: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """For each of the :func:`segment_keys`, how many keys with that number the set can leave out.

    A linked set that meets this one by such keys has more of them in common with it.
    """
    parts = [(len(cut), max(unchanged - 1, 0)) for _, _, cut, unchanged in _cut_segments(shingles, percent, lower, segments)]
    # First shingles follow in some sets; all of them are needed.
    counts, spare = zip(*parts, (len(shingles), 0))
    return np.repeat(spare, counts)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The bitmap of a set: one bit for each shingle, which others may share.

    Large sets have longer bitmaps, at least four bits a shingle.
    """
    width = max(BITS, 1 << (4 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(mix(shingles) % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has at a smaller width."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def may_link(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int, percent: int) -> bool:
    """Whether two sets of these bitmaps and sizes can be similar enough."""
    words = min(len(a), len(b))
    a, b = folded(a, words), folded(b, words)
    slack = min(size_a - int(np.bitwise_count(a).sum()), size_b - int(np.bitwise_count(b).sum()))
    return (int(np.bitwise_count(a & b).sum()) + slack) * (100 + percent) >= percent * (size_a + size_b)


class SignatureTree:
    """Documents with their shingle bitmaps, and the OR of each ``FANOUT`` of them above."""

    def __init__(self, bits: np.ndarray, size: np.ndarray):
        # slack: shingles that share a bit with another one of their own document
        self.levels = [(bits, size, size, size - np.bitwise_count(bits).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, slack = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))

    def __len__(self) -> int:
        return len(self.levels[0][0])


def _possible(a, b, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether node pairs can hold a link, by size range and maximum overlap."""
    (bits_a, low_a, high_a, slack_a), (bits_b, low_b, high_b, slack_b) = a, b
    sized = (high_a[i] * 100 >= low_b[j] * percent) & (high_b[j] * 100 >= low_a[i] * percent)
    overlap = np.zeros(len(i), np.int64)
    at = np.flatnonzero(sized)
    for s in range(0, len(at), 4096):
        part = at[s : s + 4096]
        overlap[part] = np.bitwise_count(bits_a[i[part]] & bits_b[j[part]]).sum(1, dtype=np.int64)
    overlap += np.minimum(slack_a[i], slack_b[j])
    # similarity >= p/100 needs overlap * (100 + p) >= p * (size + size)
    return sized & (overlap * (100 + percent) >= percent * (low_a[i] + low_b[j]))


def linked_pairs(a: SignatureTree, other: SignatureTree | None, percent: int, linked: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Pairs of documents that link, enough of them to connect all that do.

    Positions count through ``a`` and then ``other``; without ``other``, the pairs are those
    within ``a``. ``linked`` decides on pairs that the bitmaps allow.
    """
    b = a if other is None else other
    shift = 0 if other is None else len(a)
    parent = list(range(shift + len(b)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found: list[tuple[int, int]] = []
    zero = np.zeros(1, np.int64)
    stack = [(len(a.levels) - 1, len(b.levels) - 1, zero, zero)]
    while stack:
        u, v, i, j = stack.pop()
        keep = _possible(a.levels[u], b.levels[v], i, j, percent)
        i, j = i[keep], j[keep]
        if len(i) > 4096:
            stack += [(u, v, i[s : s + 4096], j[s : s + 4096]) for s in range(0, len(i), 4096)]
        elif u == v == 0:
            for x, y in zip(i.tolist(), (j + shift).tolist()):
                if x != y and root(x) != root(y) and linked(x, y):
                    parent[root(x)] = root(y)
                    found.append((x, y))
        elif len(i):
            step_a, step_b = u >= v, v >= u
            if step_a:
                i, j = (np.repeat(i, FANOUT) * FANOUT + np.tile(np.arange(FANOUT), len(i)), np.repeat(j, FANOUT))
            if step_b:
                i, j = (np.repeat(i, FANOUT), np.repeat(j, FANOUT) * FANOUT + np.tile(np.arange(FANOUT), len(j)))
            u, v = u - step_a, v - step_b
            there = (i < len(a.levels[u][0])) & (j < len(b.levels[v][0]))
            if other is None and u == v:
                there &= i <= j
            stack.append((u, v, i[there], j[there]))
    return found


def _set_id(shingles: np.ndarray, n: int) -> int:
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(n)), keepdims=True))[0].view(np.int64))


def _block_sets(texts: pa.Array, n: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """The shingle set of every text, block by block."""
    for block in blocks(texts):
        words = block.words()
        hashes = words.hashes(LOWER[block.data])
        yield block.rows, [shingle_set(hashes[a:b], n) for a, b in zip(words.first[:-1], words.first[1:])]


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, set_id, lowest, bits``, the last three of its set.

    ``lowest`` is the smallest shingle, ``bits`` the :func:`signature`. A column ``row_key``
    of the documents is passed on.
    """
    names = ["doc_id", *(c for c in docs.columns if c == "row_key")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _block_sets(batch.column("text"), n):
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s, n) if len(s) else None for s in sets], pa.int64()),
                    pa.array([int(s[0].view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[rows] for c in names), *columns], [*names, "n_shingles", "set_id", "lowest", "bits"])

    fields = "doc_id long, " + "row_key binary, " * ("row_key" in names) + "n_shingles long, set_id long, lowest long, bits binary"
    return docs.select(F.col("doc_id").cast("long"), *names[1:], "text").mapInArrow(convert, fields)


def set_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The :func:`segment_keys` of every set and their :func:`spare_keys`: ``set_id, key, spare``.

    A task sends the keys of equal texts once. They aren't kept beside the sets, as they would
    take more room than the texts.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (lower, segments), sent = size_classes(percent), set()
        for batch in batches:
            for _, sets in _block_sets(batch.column("text"), n):
                new = {_set_id(s, n): s for s in sets if len(s)}
                new = {k: s for k, s in new.items() if k not in sent}
                sent.update(new)
                if new:
                    keys = [segment_keys(s, percent, lower, segments) for s in new.values()]
                    spare = [spare_keys(s, percent, lower, segments)[: len(k)] for s, k in zip(new.values(), keys)]
                    ids = np.repeat(np.fromiter(new, np.int64, len(new)), [len(k) for k in keys])
                    columns = [pa.array(ids), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(spare), pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["set_id", "key", "spare"])

    return docs.select("text").mapInArrow(convert, "set_id long, key long, spare int")


def candidate_families(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Sets that may link, with their family: ``set_id, family``. Sets that link share one.

    Of the keys that two linked sets have in common, the rarest is never among the spare ones
    that either leaves out, as all the others are more common.
    """
    same_key = Window.partitionBy("key")
    counted = set_keys(docs, n, percent).select(
        "*", F.count("*").over(same_key).alias("n"), (F.min("set_id").over(same_key) < F.max("set_id").over(same_key)).alias("shared")
    )
    # Equal texts in several tasks send the same keys.
    shared = counted.where("shared").drop("shared").distinct()
    commonest = F.row_number().over(Window.partitionBy("set_id", "spare").orderBy(F.desc("n"), "key"))
    kept = shared.withColumn("place", commonest).where("place > spare")
    families = components(kept.select(F.col("set_id").alias("a"), F.min("set_id").over(same_key).alias("b")))
    return families.select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def _family_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Tasks for the tree joins: each member with the pairs of blocks it takes part in.

    Blocks follow the set sizes, so a block meets only those whose sizes are near enough. They
    are cut by the numbers of members of each size; within a size a hash deals them out, so
    no task puts a family in order.
    """
    sizes = members.groupBy("family", "n_shingles").agg(F.count("*").alias("n"))
    smaller = F.sum("n").over(Window.partitionBy("family").orderBy("n_shingles")) - F.col("n")
    sizes = written(sizes.withColumn("smaller", smaller))
    block = F.floor((F.col("smaller") + F.pmod(F.xxhash64("set_id"), "n")) / BLOCK_DOCS)
    placed = members.join(sizes, ["family", "n_shingles"]).withColumn("block", block).drop("n", "smaller")

    own_blocks = F.sequence(F.floor(F.col("smaller") / BLOCK_DOCS), F.floor((F.col("smaller") + F.col("n") - 1) / BLOCK_DOCS))
    ranges = sizes.select("family", "n_shingles", F.explode(own_blocks).alias("other")).groupBy("family", "other").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    bounds = ranges.select("family", F.col("other").alias("block"), F.col("low").alias("own_low"), F.col("high").alias("own_high"))
    near = (F.col("own_high") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("own_low") * percent)
    pairs = bounds.join(ranges, "family").where(near)
    return placed.join(pairs.select("family", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")), ["family", "block"])


def _join_blocks(key: tuple, members: list[tuple], percent: int, linked: Callable[[tuple, tuple], bool]) -> pa.Table:
    """Links between two blocks, or within one: ``members`` are ``(size, lowest shingle,
    set_id, block, bitmap, ...)``, and ``linked`` decides on two of them."""
    members = sorted(members, key=lambda m: m[:3])
    left, right = ([m for m in members if (m[3] == key[1].as_py()) == side] for side in (True, False))
    trees = [SignatureTree(np.stack([folded(m[4], BITS // 64) for m in side]), np.array([m[0] for m in side], np.int64)) if side else None for side in (left, right)]
    within, ordered = key[1].as_py() == key[2].as_py(), left + right
    pairs = linked_pairs(*trees, percent, lambda x, y: linked(ordered[x], ordered[y])) if left and (within or right) else []
    return pa.table({"a": pa.array([ordered[x][2] for x, _ in pairs], pa.int64()), "b": pa.array([ordered[y][2] for _, y in pairs], pa.int64())})


def set_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set ids, enough to connect each component."""
    # One document sends its text for each set.
    sender = "row_key" if "row_key" in sets.columns else "doc_id"
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(sender).alias("sender"), *[F.first(c).alias(c) for c in ("n_shingles", "lowest", "bits")])
    members = written(candidate_families(docs, n, percent).join(classes, "set_id"))

    def possible(key: tuple, table: pa.Table) -> pa.Table:
        rows = zip(*(table.column(c).to_pylist() for c in ("n_shingles", "lowest", "set_id", "block", "bits")))
        return _join_blocks(key, [(*row[:4], np.frombuffer(row[4], np.uint64)) for row in rows], percent, lambda x, y: may_link(x[4], x[0], y[4], y[0], percent))

    signed = _family_blocks(members, percent).select("family", "first", "second", "n_shingles", "lowest", "set_id", "block", "bits")
    closer = components(signed.groupBy("family", "first", "second").applyInArrow(possible, "a long, b long"))
    left = closer.select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(members.select("set_id", "sender", "n_shingles"), "set_id")
    tasks = written(_family_blocks(left, percent))

    # A repeated doc_id is settled by the set's size and id.
    # Written, so that the join with the texts is planned by the list's true size.
    wanted = written(tasks.select("sender", "set_id").distinct())
    texts = docs.select((F.col("doc_id").cast("long") if sender == "doc_id" else F.col(sender)).alias("id"), "text").join(wanted, F.col("id").eqNullSafe(F.col("sender"))).select("set_id", "text")

    def overlap(x: tuple, y: tuple) -> bool:
        common = len(np.intersect1d(x[5], y[5], assume_unique=True))
        return common * 100 >= percent * (x[0] + y[0] - common)

    # Texts travel rather than shingles: they compress, hashes don't.
    def exact(key: tuple, table: pa.Table) -> pa.Table:
        members = {}
        for rows, found in _block_sets(table.column("text").cast(pa.large_string()).combine_chunks(), n):
            known = zip(*(table.column(c).combine_chunks()[rows].to_pylist() for c in ("set_id", "block", "n_shingles")))
            for (set_id, block, size), s in zip(known, found):
                if len(s) == size and _set_id(s, n) == set_id:
                    members[set_id] = size, int(s[0]), set_id, block, signature(s), s
        return _join_blocks(key, list(members.values()), percent, overlap)

    return tasks.drop("sender").join(texts, "set_id").select("family", "first", "second", "set_id", "block", "n_shingles", "text").groupBy("family", "first", "second").applyInArrow(exact, "a long, b long")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents: ``doc_id, n_shingles, component_id``.

    :param docs: documents with ``doc_id`` and ``text``; other columns are ignored
    :param n: words in a shingle; words are lower-cased (A-Z) runs of bytes other than
        ASCII white space
    :param percent: smallest Jaccard similarity of a link, in percent

    A document with fewer than ``n`` words has its whole word sequence as its one
    shingle. A null or blank text has an empty set, links with nothing and is its own
    component. ``component_id`` is the smallest ``doc_id`` that links lead to; null ids
    count only where a component has no other. Repeated rows give repeated rows.
    """
    return _grouped(docs, n, percent).select("doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows of :func:`shingle_sets` with the ``leader`` of their component.

    The leader is the row with the smallest ``doc_id``, then the smallest ``row_key`` if
    the documents have one; rows without an id come last.
    """
    sets = written(shingle_sets(docs, n))
    place = F.struct(F.isnull("doc_id").alias("missing"), *(c for c in ("doc_id", "row_key") if c in sets.columns))
    linked = components(set_links(docs, sets, n, percent))
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(place).alias("class_leader"))
    joined = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id")
    smallest = joined.groupBy("component").agg(F.min("class_leader").alias("component_leader"))
    merged = joined.join(smallest, "component").select("set_id", "component_leader")
    known = classes.join(merged, "set_id", "left").select("set_id", F.coalesce("component_leader", "class_leader").alias("leader"))
    columns = [*(c for c in sets.columns if c not in ("lowest", "bits")), "leader"]
    empty = sets.where("set_id IS NULL").withColumn("leader", place).select(columns)
    return sets.where("set_id IS NOT NULL").join(known, "set_id", "left").select(columns).union(empty)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of :func:`near_duplicate_groups`, with all columns.

    The smallest ``doc_id`` stays. Each row is judged by its own text, whether its id is
    missing, repeats or not; rows that agree in both id and text stay or go together.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    later = _grouped(keyed, n, percent).where("row_key <> leader.row_key").select("row_key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key().alias("row_key"))
    return rows.join(later, "row_key", "left_anti").select("doc.*")
