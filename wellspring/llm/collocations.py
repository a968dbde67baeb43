"""Collocations: phrases that occur more often than their parts suggest.

Texts are parsed into overlapping chunks whose borders depend on nearby words only, so
copies of a passage fall into the same chunks wherever they stand. Each different chunk is
kept once, with its number of occurrences, and phrases are counted inside it with that
weight. A chunk ends with the first words of the next one; a phrase belongs to the chunk in
which it starts, so overlaps count once.

A phrase of at least ``least`` occurrences consists of word pairs that have as many. Pairs
are counted first, by hash, and longer phrases are built only from pairs that may reach
that number. The filter that tells has a bounded size; if it fills up, more phrases are
counted than needed, and the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.frames import written
from wellspring.llm.words import LOWER, SPACE, Block, blocks, grams, mix

#: Bytes that end a piece of text; no phrase crosses them.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: A chunk starts at one word pair in this many.
CHUNK_WORDS = 64
FILTER_BITS_PER_PAIR = 16
MAX_FILTER_BITS = 1 << 28
UNKNOWN = "und"


def _strings(values: list[bytes]) -> pa.Array:
    return pc.cast(pa.array(values, pa.binary()), options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))


def _parse(block: Block, overlap: int, chunk_words: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of a block's texts: the row of each, its text and how many of its words
    are not repeated by the next chunk. Words are joined by one space, pieces by a line feed."""
    words = block.words(SPACE | PIECE_END)
    count = len(words.starts)
    if not count:
        return np.zeros(0, np.int64), [], np.zeros(0, np.int32)
    last = np.zeros(count, bool)
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    marks = np.concatenate([[0], np.cumsum(PIECE_END[block.data])])
    ends_piece = last | (marks[np.append(words.starts[1:], len(block.data))] > marks[words.ends])

    sizes = words.ends - words.starts
    place = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = LOWER[block.data]
    joined = np.full(place[-1], ord(" "), np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(count), sizes)] = data[~(SPACE | PIECE_END)[data]]
    joined[place[1:][ends_piece] - 1] = ord("\n")

    opens = np.zeros(count, bool)
    opens[:-1] = (grams(words.hashes(data), 2) % np.uint64(chunk_words) == 0) & ~last[:-1]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    start = np.flatnonzero(opens)
    stop = np.append(start[1:], count)
    row = np.searchsorted(words.first, start, "right") - 1
    end = np.minimum(stop + overlap, words.first[row + 1])
    text = joined.tobytes()
    return row, [text[a : b - 1] for a, b in zip(place[start].tolist(), place[end].tolist())], (stop - start).astype(np.int32)


def _chunks(overlap: int, chunk_words: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                row, texts, owned = _parse(block, overlap, chunk_words)
                langs = batch.column("lang")[block.rows].take(pa.array(row))
                yield pa.RecordBatch.from_arrays([langs, _strings(texts), pa.array(owned)], ["lang", "chunk", "owned"])

    return convert


class _Dictionary:
    """The words of a block of chunks: ``weight`` is how often a word starts a phrase there
    (0 in overlaps), ``pairs`` tells which words are followed by another in their piece."""

    def __init__(self, batch: pa.RecordBatch, block: Block):
        self.block, self.words = block, block.words()
        lengths = np.diff(self.words.first)
        chunk = np.repeat(np.arange(len(lengths)), lengths)
        inside = np.arange(len(chunk)) - self.words.first[chunk]
        owned = batch.column("owned")[block.rows].to_numpy()
        self.weight = np.where(inside < owned[chunk], batch.column("n")[block.rows].to_numpy()[chunk], 0)
        after = np.append(block.data, ord("\n")).astype(np.uint8)[self.words.ends]
        self.pairs = (after == ord(" ")) & (inside + 1 < lengths[chunk])
        langs = batch.column("lang")[block.rows].dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[chunk]

    def keys(self) -> np.ndarray:
        """A hash of each word's language, the word and the next one."""
        both = np.append(grams(self.words.hashes(self.block.data), 2), np.uint64(0))[: len(self.weight)]
        salts = np.array([zlib.crc32(x.encode()) for x in self.langs.to_pylist()], np.uint64)
        return mix(both + salts[self.lang]) if len(both) else both


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    values, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return values, first, group, np.bincount(group, weights, len(values)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("chunk")):
            found = _Dictionary(batch, block)
            counted = found.pairs & (found.weight > 0)
            keys, _, _, sums = _sums(found.keys()[counted], found.weight[counted])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], ["key", "n"])


def _pair_filter(dictionary: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for the key of every word pair with ``least`` occurrences."""
    pairs = dictionary.mapInArrow(_count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = written(pairs.where(F.col("n") >= least).select("key"))
    bits = 1 << 10
    while bits < min(MAX_FILTER_BITS, FILTER_BITS_PER_PAIR * frequent.count()):
        bits *= 2
    probes = F.array("key", F.shiftrightunsigned("key", 32))
    bit = frequent.select(F.explode(probes).alias("probe")).select(F.col("probe").bitwiseAND(bits - 1).alias("bit"))
    cells = bit.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("flags")).toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["flags"].to_numpy(np.int64)
    return table.view(np.uint64)


def _may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for probe in (keys, keys >> np.uint64(32)):
        bit = probe & np.uint64(64 * len(table) - 1)
        found &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return found


def _count_phrases(shared, max_words: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for block in blocks(batch.column("chunk")):
                found, text = _Dictionary(batch, block), block.data.tobytes()
                frequent = found.pairs & _may_hold(table, found.keys())
                word = found.words.ids(block.data)
                spread = int(word.max(initial=0)) + 1
                at = np.flatnonzero(found.weight)
                phrase = found.lang[at].astype(np.int64)
                for size in range(1, max_words + 1):
                    if size > 1:
                        go_on = frequent[at + size - 2]
                        at, phrase = at[go_on], phrase[go_on]
                    _, first, phrase, sums = _sums(phrase * spread + word[at + size - 1], found.weight[at])
                    shown = at[first]
                    spans = zip(found.words.starts[shown].tolist(), found.words.ends[shown + size - 1].tolist())
                    columns = [found.langs.take(pa.array(found.lang[shown])), _strings([text[a:b] for a, b in spans]), pa.array(np.full(len(shown), size, np.int32)), pa.array(sums)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return convert


def count_phrases(docs: DataFrame, max_words: int = 5, least: int = 100) -> DataFrame:
    """Occurrences of phrases per language: ``lang, phrase, size, n``.

    Holds every word, and every phrase of up to ``max_words`` words that occurs at least
    ``least`` times within pieces of text. A-Z are lower-cased, words end at spaces and tabs,
    pieces at ``.,;:!?`` and line ends. A null ``lang`` counts as ``und``, a null text as
    empty; repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks(max_words - 1, CHUNK_WORDS), "lang string, chunk string, owned int")
    dictionary = written(chunks.groupBy("lang", "chunk", "owned").agg(F.count("*").alias("n")))
    shared = docs.sparkSession.sparkContext.broadcast(_pair_filter(dictionary, least))
    counted = dictionary.mapInArrow(_count_phrases(shared, max_words), "lang string, phrase string, size int, n long")
    summed = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return written(summed.where((F.col("size") == 1) | (F.col("n") >= least)))


def collocations(docs: DataFrame, max_words: int = 5, least: int = 100, absorbed_percent: int = 100) -> DataFrame:
    """Phrases scored by how much more often they occur than chance would join their parts.

    Returns ``lang, phrase, a, l, r, n, score`` for each phrase of two or more words counted
    by :func:`count_phrases`: ``a`` its occurrences, ``n`` the language's words, and for its
    weakest cut in two the occurrences ``l`` and ``r`` of the parts and the score
    ``floor(1000 * a * n / (l * r))``. Of equally weak cuts the first counts. A phrase is
    left out if a longer one around it has at least ``absorbed_percent`` of its occurrences.
    """
    counts = count_phrases(docs, max_words, least)
    phrases = counts.where("size > 1")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))

    shorter = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    around = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("n").alias("longer"))
    longest = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = phrases.join(longest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("n")))

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    of_left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    known = parts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"]).join(totals, "lang")
    # Products of two counts need more than 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return known.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def top_collocations(scored: DataFrame, top: int = 2000) -> DataFrame:
    """Each language's first ``top`` phrases: by score, then occurrences, then in byte order."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
