"""Language-model scoring of documents by cross-entropy difference.

Two bigram models, one of a target corpus and one of the background corpus, share one
vocabulary, order and smoothing. A document's score is the mean over its words of the
target model's loss minus the background model's: the lower, the more it reads like the
target.

The models hold every word and every word pair of both corpora, so they grow with the
data and are never in one place. Texts are packed into blocks. Each block sends its
distinct words and pairs, with their numbers, to the tasks that count them, one for each
range of their hashes, and gets back the numbers in both corpora. The same rows thus
count the corpora and ask for what a block's losses need.

Words and pairs are told apart by 63-bit hashes. Should two of them share one, a few
documents' losses change slightly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.frames import free_name, row_key, written
from wellspring.llm.words import LOWER, blocks, mix

#: Words that the single-word model adds, spread by its chances, to what follows a word.
PRIOR = 2.0
#: A counting task takes the entries of about this many words of text.
TASK_WORDS = 500_000
#: A block has about this many words and texts; larger ones send fewer entries in all.
BLOCK_WORDS = 350_000
PIECE_BYTES = 256 << 10
#: Rows go to Python in batches of this size: both sides hold a batch in memory, and rows are long.
BATCH_BYTES = "4m"
LOSSES = ["target_loss", "background_loss", "loss_difference"]

_KEY_BYTES = 32
_BLOCKS = "row_keys binary, first binary, vocabulary binary, codes binary, n_words long"
_ENTRIES = "block long, in_target boolean, in_background boolean, shard long, entries binary, numbers binary"
_COUNTS = "block long, shard long, target binary, background binary, vocabulary long"


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([row[k] for row in rows], kinds[kind]) for k, (name, kind) in enumerate(fields)})


def _planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on: Spark's compression
    of shuffles and tables then removes the zeros of small numbers."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word hashes: the distinct ones, and each word's place in them.

    Words are hashed a piece of text at a time, since that takes many times the text's size.
    """
    pieces, size = [], 0
    for batch in batches:
        for piece in blocks(batch.column("text"), PIECE_BYTES):
            words = piece.words()
            more = len(words.starts) + len(words.first)
            if pieces and size + more > BLOCK_WORDS:
                yield from _block(pieces).to_batches()
                pieces, size = [], 0
            keys = b"".join(batch.column("row_key")[piece.rows].to_pylist())
            pieces.append((keys, np.diff(words.first), words.hashes(LOWER[piece.data])))
            size += more
    if pieces:
        yield from _block(pieces).to_batches()
    pa.default_memory_pool().release_unused()


def _block(pieces: list[tuple[bytes, np.ndarray, np.ndarray]]) -> pa.Table:
    """One row of row keys, numbers of words by text, and word hashes."""
    keys, numbers, hashes = zip(*pieces)
    first = np.cumsum(np.concatenate([[0], *numbers]), dtype=np.int64)
    vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    return _rows(_BLOCKS, [(b"".join(keys), _planes(first), _planes(np.diff(vocabulary, prepend=np.uint64(0))), _planes(codes.astype(np.uint32)), len(codes))])


def _entries(first: bytes, vocabulary: bytes, codes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's words and then its pairs of neighbours in a text, as hashes; and for each
    word whether it opens a text, and so is no pair's second word."""
    starts = _values(first, np.int64)
    words = np.cumsum(_values(vocabulary, np.uint64))[_values(codes, np.uint32)]
    opens = np.zeros(len(words), bool)
    opens[starts[:-1][starts[:-1] < starts[1:]]] = True
    inner = np.flatnonzero(~opens)
    # The lowest bit tells pairs from words.
    pairs = mix(mix(words[inner - 1]) + words[inner]) | np.uint64(1)
    return np.concatenate([words & ~np.uint64(1), pairs]), opens


def _send(packed: DataFrame, shards: int) -> DataFrame:
    """Each block's entries, cut where the ranges of the counting tasks end."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                entries, numbers = np.unique(_entries(value["first"], value["vocabulary"], value["codes"])[0], return_counts=True)
                shard = ((entries >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                cuts = [*np.flatnonzero(np.diff(shard, prepend=-1)).tolist(), len(shard)]
                numbers = numbers.astype(np.uint32)
                asks = value["block"] if value["asks"] else None
                rows = [(asks, value["in_target"], value["in_background"], int(shard[a]), _planes(np.diff(entries[a:b], prepend=np.uint64(0))), _planes(numbers[a:b])) for a, b in zip(cuts, cuts[1:])]
                yield from _rows(_ENTRIES, rows).to_batches()
        pa.default_memory_pool().release_unused()

    return packed.select("block", "asks", "in_target", "in_background", "first", "vocabulary", "codes").mapInArrow(convert, _ENTRIES)


def _count(sent: pa.Table) -> pa.Table:
    """Numbers in both corpora of what each asking block sent, in its order; and one row
    with the number of different words in either corpus."""
    lists = [np.cumsum(_values(x.as_py(), np.uint64)) for x in sent.column("entries")]
    ends = np.cumsum([0, *map(len, lists)]).tolist()
    entries, at = np.unique(np.concatenate(lists), return_inverse=True)
    numbers = np.concatenate([_values(x.as_py(), np.uint32) for x in sent.column("numbers")])
    totals = []
    for side in ("in_target", "in_background"):
        counted = np.repeat(sent.column(side).to_numpy(), np.diff(ends))
        totals.append(np.bincount(at, numbers * counted, len(entries)).astype(np.int64))
    shard = sent.column("shard")[0].as_py()
    words = (entries & np.uint64(1) == 0) & (totals[0] + totals[1] > 0)
    rows = [(None, shard, None, None, int(words.sum()))]
    for block, a, b in zip(sent.column("block").to_pylist(), ends, ends[1:]):
        if block is not None:
            rows.append((block, shard, *(_planes(total[at[a:b]]) for total in totals), None))
    return _rows(_COUNTS, rows)


def score_documents(docs: DataFrame, target: DataFrame, background: DataFrame | None = None) -> DataFrame:
    """The documents with ``n_words, target_loss, background_loss, loss_difference``.

    ``target`` and ``background`` need a ``text`` column; without ``background``, the
    documents themselves are the background corpus. Losses are nats per word, words are
    compared without regard to the case of A-Z, and a word's chance depends on the one
    before it in the same text. Words of neither corpus count as one more, unseen word.

    A null text or one without words has 0 words and null losses. Repeated rows all count
    and have the same score. Empty corpora make every word as likely as any other, and no
    documents give no rows. Columns with the names of the new ones are replaced; all others
    pass unchanged.
    """
    key = free_name(docs, "row_key")
    read = lambda df: df.select(F.lit(b"").alias("row_key"), "text")
    corpora = [(docs.select(row_key().alias("row_key"), "text"), True, False, background is None), (read(target), False, True, False)]
    corpora += [] if background is None else [(read(background), False, False, True)]
    packed = None
    for texts, *flags in corpora:
        part = texts.mapInArrow(_pack, _BLOCKS).select("*", *(F.lit(flag).alias(name) for flag, name in zip(flags, ("asks", "in_target", "in_background"))))
        packed = part if packed is None else packed.union(part)
    # Written, because blocks must stay as they are while their counts are gathered.
    packed = written(packed.withColumn("block", F.monotonically_increasing_id()), BATCH_BYTES)
    size = lambda side: F.coalesce(F.sum(F.when(F.col(side), F.col("n_words"))), F.lit(0))
    n_words, *sizes = packed.agg(F.coalesce(F.sum("n_words"), F.lit(0)), size("in_target"), size("in_background")).first()

    shards = 1 + n_words // TASK_WORDS
    counts = written(_send(packed, shards).groupBy("shard").applyInArrow(_count, _COUNTS), BATCH_BYTES)
    n_vocabulary = 1 + (counts.agg(F.sum("vocabulary")).first()[0] or 0)

    def losses(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0].as_py() for name in ("row_keys", "first", "vocabulary", "codes")}
        keys = row.pop("row_keys")
        entries, opens = _entries(**row)
        # Places in the sorted distinct entries, which is the order of the answers.
        places = np.unique(entries, return_inverse=True)[1]
        at, pair_at = places[: len(opens)], np.zeros(len(opens), np.int64)
        pair_at[~opens] = places[len(opens) :]
        first = _values(row["first"], np.int64)
        answers, means = answers.sort_by("shard"), []
        for side, size in zip(("target", "background"), sizes):
            known = np.concatenate([np.zeros(0, np.int64), *(_values(x.as_py(), np.int64) for x in answers.column(side))])
            alone = (known[at] + 1.0) / (size + n_vocabulary)
            after = (known[pair_at] + PRIOR * alone) / (np.roll(known[at], 1) + PRIOR)
            total = np.concatenate([[0], np.cumsum(-np.log(np.where(opens, alone, after)))])
            means.append((total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1))
        n = np.diff(first)
        columns = [pa.array(x, mask=n == 0) for x in (*means, means[0] - means[1])]
        ids = [keys[k : k + _KEY_BYTES] for k in range(0, len(keys), _KEY_BYTES)]
        return pa.table([pa.array(ids, pa.binary()), pa.array(n), *columns], ["scored_key", "n_words", *LOSSES])

    asking = packed.where("asks").select("block", "row_keys", "first", "vocabulary", "codes").groupBy("block")
    answers = counts.where("block IS NOT NULL").select("block", "shard", "target", "background").groupBy("block")
    scores = asking.cogroup(answers).applyInArrow(losses, "scored_key binary, n_words long, " + ", ".join(f"{x} double" for x in LOSSES))
    own = docs.withColumn(key, row_key()).drop("n_words", *LOSSES)
    return own.join(scores.dropDuplicates(["scored_key"]), F.col(key) == F.col("scored_key")).drop(key, "scored_key")
