"""Language identification with language-bitmask n-gram filters.

Each language contributes the n-grams that are common in its training texts. They are
stored in one bit-sliced Bloom filter: every slot is a bitmask with one bit per
language, so AND-ing an n-gram's slots returns all languages that contain it at once.
A text's language is the one whose n-grams cover most of it, after taking off the
matches that the filter's false-positive rate alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wellspring.llm.frames import append_columns
from wellspring.llm.words import blocks, mix

#: An n-gram is common when at least this share of the language's n-grams are it, which
#: bounds a language's profile to ``1 / COMMON`` entries.
COMMON = 2e-5
#: It must also be at least this fraction as frequent as in the language that uses it most.
RELATIVE = 0.1
SLOTS = 1 << 19
PROBES = 3
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[0x80:] = True


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased texts, and where each text's start.

    Runs of bytes other than letters count as one space, and so do a text's two ends.
    """
    letter = _LETTERS[data]
    opens = np.ones(len(data), bool)
    opens[1:] = letter[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    keep = letter | opens
    position = np.concatenate([[0], np.cumsum(keep)])[offsets] + 2 * np.arange(len(offsets))
    spaced = np.full(position[-1], 32, np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[keep]
    spaced[np.arange(int(keep.sum())) + 2 * owner + 1] = np.where(letter, data, 32)[keep]
    grams = np.zeros(len(spaced), np.uint32)
    if len(spaced) >= 4:
        grams[:-3] = spaced[:-3] | spaced[1:-2] << np.uint32(8) | spaced[2:-1] << np.uint32(16) | spaced[3:] << np.uint32(24)
    return grams, position


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the n-grams of this task's texts with their numbers."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block in blocks(pc.utf8_lower(batch.column("text"))):
            grams, position = byte_grams(block.data, block.offsets)
            langs = np.array(batch.column("lang")[block.rows].to_pylist())
            owner = np.repeat(np.arange(len(langs)), np.diff(position))
            inside = np.arange(len(grams)) < np.repeat(position[1:] - 3, np.diff(position))
            for lang in np.unique(langs):
                values, counts = np.unique(grams[(langs == lang)[owner] & inside], return_counts=True)
                if lang in totals:
                    both = np.concatenate([totals[lang][0], values])
                    values, at = np.unique(both, return_inverse=True)
                    counts = np.bincount(at, np.concatenate([totals[lang][1], counts]), len(values)).astype(np.int64)
                totals[lang] = values, counts
    for lang, (values, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(values)), pa.array(values.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


@dataclass
class LanguageFilter:
    """``masks[p]`` holds, per slot, one bit for each of 64 languages."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
        masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
        for k, values in enumerate(grams):
            for slots in _probes(values):
                masks[k // 64, slots] |= np.uint64(1 << (k % 64))
        return cls(languages, masks)

    def coverage(self, grams: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams (rows) that each language has (columns)."""
        inside = np.arange(len(grams)) < np.repeat(position[1:] - 3, np.diff(position))
        total = np.maximum(np.diff(position) - 3, 1)
        out = np.zeros((len(position) - 1, len(self.languages)))
        slots = _probes(grams)
        for p, masks in enumerate(self.masks):
            found = masks[slots[0]] & masks[slots[1]] & masks[slots[2]]
            found[~inside] = 0
            for k in range(64 * p, min(64 * p + 64, len(self.languages))):
                bit = np.uint64(k % 64)
                chance = ((masks >> bit) & np.uint64(1)).mean() ** PROBES
                hits = np.add.reduceat((found >> bit).astype(np.uint8) & 1, position[:-1], dtype=np.int64)
                out[:, k] = (hits / total - chance) / (1 - chance)
        return np.maximum(out, 0)


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn the filter from all rows of ``text`` that have a ``lang``.

    Only the common n-grams of each language reach the driver.
    """
    counts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    summed = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = summed.groupBy("lang").agg(F.sum("n").alias("total"))
    common = summed.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate")).where(F.col("rate") >= COMMON)
    profile = common.toPandas()
    profile = profile[profile.rate >= RELATIVE * profile.groupby("gram").rate.transform("max")]
    languages = sorted(profile.lang.unique())
    return LanguageFilter.build(languages, [profile.gram[profile.lang == x].to_numpy(np.uint32) for x in languages])


def identify_languages(docs: DataFrame, learned: LanguageFilter, least_coverage: float = 0.0) -> DataFrame:
    """The documents with ``lang_pred`` and ``lang_score`` (0 to 1).

    The score is the winning language's part of all languages' coverage. A text that is
    null or has no letter is ``und`` with score 0, and so is one of which no learned language
    has ``least_coverage`` of the n-grams, or if no language was learned. Each row is judged by
    its own text, repeated or not. Columns of those two names are replaced; other columns pass
    unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def prepare():
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            text = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
            best = np.full(len(text), len(known.languages))
            score = np.zeros(len(text))
            if known.languages:
                for block in blocks(pc.utf8_lower(text)):
                    share = known.coverage(*byte_grams(block.data, block.offsets))
                    best[block.rows] = share.argmax(1)
                    score[block.rows] = share.max(1) / np.maximum(share.sum(1), 1e-9)
                    foreign = share.max(1) < least_coverage
                    best[block.rows][foreign], score[block.rows][foreign] = len(known.languages), 0
                best[~lettered], score[~lettered] = len(known.languages), 0
            return [pa.array(names[best], pa.string()), pa.array(score)]

        return compute

    return append_columns(docs, StructType().add("lang_pred", StringType()).add("lang_score", DoubleType()), prepare)
