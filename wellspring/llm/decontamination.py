"""Benchmark decontamination by pigeonhole edit matching.

A test item counts as leaked into a document when a passage of the document is within
an error budget (edit distance in characters) of the item. An item with a budget of k
errors is cut into k + 1 pieces: a passage within the budget must contain one of them
unchanged. One Aho-Corasick pass over a document finds all pieces of all items, and
Myers' bit-parallel edit distance verifies the surroundings of each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from wellspring.llm.frames import append_columns

#: Errors allowed per character of an item.
ERROR_RATE = 0.06
#: Items with fewer normalised characters than this must stand as whole words, unchanged.
EDITED_CHARS = 40
#: Normalised characters of items searched in one pass over the documents.
PASS_CHARS = 4_000_000

LEAKS = StructType().add("leaks", ArrayType(StructType().add("item_id", LongType()).add("errors", LongType()).add("start", LongType()).add("end", LongType())))

_BREAKS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower-cased letters and digits; anything between them is one space."""
    return _BREAKS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces of even length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """An item prepared for Myers' algorithm: a bit per character of the item."""

    def __init__(self, item: str):
        self.length = len(item)
        self.ones = (1 << self.length) - 1
        self.last = 1 << (self.length - 1)
        self.peq: dict[str, int] = {}
        for i, c in enumerate(item):
            self.peq[c] = self.peq.get(c, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """Smallest edit distance of the item to any passage of ``text``, and the
        first end of such a passage."""
        positive, negative, score = self.ones, 0, self.length
        least, end = score, 0
        for at, c in enumerate(text, 1):
            equal = self.peq.get(c, 0)
            x = equal | negative
            diagonal = (((x & positive) + positive) ^ positive) | x
            up = negative | ~(diagonal | positive) & self.ones
            down = positive & diagonal
            if up & self.last:
                score += 1
            elif down & self.last:
                score -= 1
            # A passage may start anywhere, so nothing is carried into the first row.
            up, down = up << 1 & self.ones, down << 1 & self.ones
            positive = down | ~(x | up) & self.ones
            negative = up & x
            if score < least:
                least, end = score, at
        return least, end


class Matcher:
    """Finds the items of one pass in texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        budgets = [int(len(text) * error_rate) if len(text) >= EDITED_CHARS else 0 for _, text in items]
        self.items = [(item_id, text, budget, Pattern(text), Pattern(text[::-1])) for (item_id, text), budget in zip(items, budgets)]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget, *_rest) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            self.automaton.add_word(piece, (len(piece), at))
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def leaks(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """``(item_id, errors, start, end)`` of the best passage for each leaked item,
        with offsets in the normalised text."""
        if self.empty or not text:
            return []
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            whole = text[end + 1 : end + 2] in ("", " ") and text[max(0, end - length) : end + 1 - length] in ("", " ")
            for k, offset in places:
                if whole or len(self.items[k][1]) >= EDITED_CHARS:
                    starts.setdefault(k, set()).add(end + 1 - length - offset)
        found = []
        for k, begins in starts.items():
            item_id, item, budget, forward, backward = self.items[k]
            best = (budget + 1, 0, 0)
            for low, high in _windows(sorted(begins), budget):
                low, high = max(0, low - budget), high + len(item) + budget
                errors, end = forward.best(text[low:high])
                if errors < best[0]:
                    _, length = backward.best(text[low : low + end][::-1])
                    best = (errors, low + end - length, low + end)
            if best[0] <= budget:
                found.append((item_id, *best))
        return sorted(found, key=lambda leak: (leak[0] is None, leak))


def _windows(begins: list[int], budget: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring begins, so that overlapping surroundings are read once."""
    low = high = begins[0]
    for begin in begins[1:]:
        if begin > high + 2 * budget:
            yield low, high
            low = begin
        high = begin
    yield low, high


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items in groups of bounded size, read partition by partition."""
    group, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        item = normalise(row.text)
        if item:
            group.append((row.item_id, item))
            size += len(item)
        if size >= PASS_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents with a column ``leaks``: the test items that they contain.

    :param docs: documents with ``text``; all columns pass, one named ``leaks`` is replaced
    :param benchmark: test items with ``item_id`` and ``text``
    :param error_rate: allowed edits per character of the normalised item

    Each leak has the item's id, its edit distance, and the passage's offsets in the
    normalised text. Case, punctuation and spacing don't count. Items with fewer than
    ``EDITED_CHARS`` normalised characters are found only as whole words without errors, and
    those without a letter or digit never. An item without an id is reported with a null id;
    repeated items count once, repeated documents each for itself. A null or empty document
    has an empty list, and so has every document if there are no items. A benchmark of any size is searched in
    groups of ``PASS_CHARS`` characters, one pass over the documents for each.
    """
    context = docs.sparkSession.sparkContext
    columns = docs.columns
    parts = []
    for number, items in enumerate(_passes(benchmark)):
        shared = context.broadcast(items)

        def prepare(shared=shared):
            matcher = Matcher(shared.value, error_rate)

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                found = (matcher.leaks(normalise(text.as_py())) for text in batch.column("text"))
                names = LEAKS["leaks"].dataType.elementType.names
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
                return [pa.array([[dict(zip(names, leak)) for leak in leaks] for leaks in found], kind)]

            return compute

        parts.append(f"leaks_{number}" if number else "leaks")
        docs = append_columns(docs, StructType().add(parts[-1], LEAKS["leaks"].dataType), prepare)
    kept = [docs[c] for c in columns if c != "leaks"]
    if not parts:
        return docs.select(*kept, F.array().cast(LEAKS["leaks"].dataType).alias("leaks"))
    return docs.select(*kept, (F.concat(*parts) if len(parts) > 1 else F.col("leaks")).alias("leaks"))
