"""Substring deduplication with suffix automata of the repeated passages.

A window of ``length`` consecutive words is repeated when the same words also start
somewhere else. Every word that a repeated window covers is removed.

Windows that are equal choose the same *anchor*: the word 8-gram with the smallest hash
among those they hold. Neighbouring windows mostly share an anchor, so a text falls into
short passages, one per anchor. Passages whose anchor occurs only once are done with.
Of the others, each different one is sent once, with its number of occurrences, to the
task of its anchor. The task builds suffix automata of its passages and streams them
through; the matching statistics show which of their windows occur elsewhere. A task
therefore needs no other task's text, and no automaton has to be sent to all documents.

A common phrase may be the anchor of more different passages than an automaton should
hold. Half of the words that a window has beside the phrase stand on one side of it. So
each such passage is cut in two, by the side that has them, and either part is sent to the
longer phrase that includes these words. This repeats while a phrase is too common; it ends
at the latest when the phrase is a whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from wellspring.llm.frames import append_columns, join_spread, quoted, row_key, written
from wellspring.llm.words import blocks, grams, span_hashes

GRAM = 8
#: Different passages of one phrase at most, before it is made longer.
PHRASE_PASSAGES = 500
#: An automaton is closed at the end of the phrase that brings it to this many passages.
AUTOMATON_PASSAGES = 1500
TASK_PASSAGES = 10_000


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with occurrence counts."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state``'s longest string plus ``word``, which has a transition."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes], times: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state = last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Carry the counts from longer strings to their suffixes."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[bytes], length: int) -> list[int]:
        """Starts of the windows of ``words`` that occur more than once."""
        found, state, matched = [], 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.link[state] >= 0 and self.length[self.link[state]] >= length:
                state = self.link[state]
                matched = self.length[state]
            if matched >= length and self.count[state] > 1:
                found.append(end - length)
        return found


def anchored_passages(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's passages: anchor, first window, number of windows, and the anchor's place
    in the passage."""
    windows = len(hashes) - length + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    size = min(GRAM, length)
    g = grams(hashes, size)
    place = np.lib.stride_tricks.sliding_window_view(g, length - size + 1).argmin(1) + np.arange(windows)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return g[place[start]].view(np.int64), start, np.diff(np.append(start, windows)), place[start] - start


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchor of every passage."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words = block.words()
                hashes = words.hashes(block.data)
                found = [anchored_passages(hashes[a:b], length)[0] for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["phrase"])

    return docs.select("text").mapInArrow(convert, "phrase long")


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """Every passage of every text, by a hash of its words."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words = block.words()
                hashes = words.hashes(block.data)
                parts = []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    anchor, start, windows, at = anchored_passages(hashes[a:b], length)
                    passage = span_hashes(hashes[a:b], start, start + windows + length - 1).view(np.int64)
                    parts.append((anchor, passage, start, windows, at))
                rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
                keys = batch.column("row_key")[block.rows].take(pa.array(rows))
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)]
                yield pa.RecordBatch.from_arrays([keys, *columns], ["row_key", "phrase", "passage", "start", "windows", "at"])

    return docs.select("row_key", "text").mapInArrow(convert, "row_key binary, phrase long, passage long, start long, windows long, at long")


def _passage_texts(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The words of chosen passages. Repeated rows bring a passage more than once."""
    names = ["phrase", "passage", "times", "at"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = {name: [] for name in names}, []
            for text, chosen_here in zip(batch.column("text"), batch.column("chosen")):
                words = text.as_py().encode().split()
                for p in chosen_here.as_py():
                    for name in names:
                        columns[name].append(p[name])
                    texts.append(b" ".join(words[p["start"] : p["start"] + p["windows"] + length - 1]).decode())
            yield pa.RecordBatch.from_arrays([*(pa.array(columns[name], pa.int64()) for name in names), pa.array(texts, pa.string())], [*names, "words"])

    listed = chosen.groupBy("row_key").agg(F.collect_list(F.struct(*names, "start", "windows")).alias("chosen"))
    texts = docs.select("row_key", "text").join(listed, "row_key").select("text", "chosen")
    return texts.mapInArrow(convert, "phrase long, passage long, times long, at long, words string")


def _automaton_windows(passages: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows, by suffix automata: ``phrase, passage, first, last``."""

    def search(waiting: list[tuple[int, int, int, list[bytes]]]) -> pa.RecordBatch:
        automaton, found = SuffixAutomaton(), []
        for _, _, times, words in waiting:
            automaton.add(words, times)
        automaton.finish()
        for phrase, passage, _, words in waiting:
            at = np.array(automaton.repeated(words, length), np.int64)
            if len(at):
                gap = np.flatnonzero(np.diff(at) > 1)
                found += [(phrase, passage, a, b) for a, b in zip(at[np.append(0, gap + 1)].tolist(), at[np.append(gap, len(at) - 1)].tolist())]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(4)], ["phrase", "passage", "first", "last"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, list[bytes]]] = []
        for batch in batches:
            for phrase, passage, times, words in zip(*(batch.column(c).to_pylist() for c in ("phrase", "passage", "times", "words"))):
                if waiting and waiting[-1][:2] == (phrase, passage):
                    continue
                if len(waiting) >= AUTOMATON_PASSAGES and waiting[-1][0] != phrase:
                    yield search(waiting)
                    waiting = []
                waiting.append((phrase, passage, times, words.encode().split()))
        yield search(waiting)

    tasks = max(1, -(-passages.count() // TASK_PASSAGES))
    placed = passages.select("phrase", "passage", "times", "words").repartition(tasks, "phrase").sortWithinPartitions("phrase", "passage")
    return placed.mapInArrow(stream, "phrase long, passage long, first long, last long")


def cut_passage(words: list[bytes], at: int, size: int, length: int) -> list[tuple[int, int, int]]:
    """Cut a passage whose windows all hold the phrase of ``size`` words at ``at``.

    Returns, for each part, its first window, the window after its last, and where its own
    phrase starts in the passage. That phrase is longer by half of a window's other words.
    """
    more = (length - size + 1) // 2
    windows = len(words) - length + 1
    cut = min(max(at + size + more - length, 0), windows)
    parts = [(0, cut, at - more), (cut, windows, at)]
    return [p for p in parts if p[0] < p[1]]


def _parts(passages: DataFrame, size: int, length: int) -> DataFrame:
    """The parts of passages, each with its ``offset`` in the passage ``whole``."""
    longer = size + (length - size + 1) // 2
    names = ["whole_phrase", "whole", "offset", "phrase", "passage", "times", "at"]

    def number(words: list[bytes]) -> int:
        return int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for phrase, passage, times, at, text in zip(*(batch.column(c).to_pylist() for c in ("phrase", "passage", "times", "at", "words"))):
                words = text.encode().split()
                for first, end, place in cut_passage(words, at, size, length):
                    part = words[first : end + length - 1]
                    rows.append((phrase, passage, first, number(words[place : place + longer]), number(part), times, place - first))
                    texts.append(b" ".join(part).decode())
            yield pa.RecordBatch.from_arrays([*(pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))), pa.array(texts, pa.string())], [*names, "words"])

    columns = ["phrase", "passage", "times", "at", "words"]
    return passages.select(columns).mapInArrow(convert, ", ".join(f"{name} long" for name in names) + ", words string")


def _repeated_windows(passages: DataFrame, size: int, length: int) -> DataFrame:
    """Runs of repeated windows in passages that are anchored by phrases of ``size`` words."""
    common = written(passages.groupBy("phrase").agg(F.count_distinct("passage").alias("n")).where(F.col("n") > PHRASE_PASSAGES).select("phrase"))
    if size == length or common.isEmpty():
        return written(_automaton_windows(passages, length))
    found = written(_automaton_windows(passages.join(common, "phrase", "left_anti"), length))
    wholes = passages.join(common, "phrase", "left_semi").dropDuplicates(["phrase", "passage"])
    parts = written(_parts(wholes, size, length))
    repeated = parts.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    # Parts of different passages may be equal; the first words found stand for all.
    times = parts.join(repeated, "phrase", "left_semi").groupBy("phrase", "passage").agg(F.sum("times").alias("times"), F.first("at").alias("at"), F.first("words").alias("words"))
    inside = _repeated_windows(written(times), size + (length - size + 1) // 2, length)
    back = parts.select("whole_phrase", "whole", "offset", "phrase", "passage").join(inside, ["phrase", "passage"])
    return found.union(back.select("whole_phrase", "whole", F.col("first") + F.col("offset"), F.col("last") + F.col("offset")))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents without the words of repeated windows.

    Returns all columns with ``text`` replaced by the kept words, joined by one space,
    and with ``n_words`` and ``n_removed`` (columns of those names are replaced).

    A word is a run of characters other than ASCII white space, compared unchanged.
    Windows are judged on the input, so every copy of a passage goes, the first one too;
    windows of one document count, overlapping or not. A text that is null or shorter
    than a window keeps its words. Repeated rows repeat each other's windows.
    """
    keyed = docs.select("text", F.substring(row_key(), 1, 16).alias("row_key")).where("text IS NOT NULL")
    anchors = _anchors(keyed, length).groupBy("phrase").agg(F.count("*").alias("n"))
    repeated = written(anchors.where("n > 1"))
    hits = written(join_spread(_passages(keyed, length), repeated, ["phrase"]))

    place = F.struct("row_key", "start", "windows", "at")
    distinct = written(hits.groupBy("phrase", "passage").agg(F.min(place).alias("place"), F.count("*").alias("times")).select("phrase", "passage", "times", "place.*"))
    texts = written(_passage_texts(keyed, distinct, length))
    windows = _repeated_windows(texts, min(GRAM, length), length)
    runs = windows.groupBy("phrase", "passage").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    known = written(runs.join(distinct.select("phrase", "passage", F.col("times").alias("n")), ["phrase", "passage"]))
    spans = join_spread(hits.select("row_key", "phrase", "passage", "start"), known, ["phrase", "passage"])
    removed = written(spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "runs")).alias("removed")))

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, sizes, gone = [], [], []
            for text, passages in zip(pc.struct_field(batch.column("doc"), "text"), batch.column("removed")):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for p in passages.as_py() or ():
                    for run in p["runs"]:
                        change[p["start"] + run["first"]] += 1
                        change[p["start"] + run["last"] + length] -= 1
                covered = np.cumsum(change[:-1]) > 0
                texts.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c]).decode())
                sizes.append(len(words))
                gone.append(int(covered.sum()))
            return [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]

        return compute

    cleaned = StructType().add("kept_words", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    rows = docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("doc"), F.substring(row_key(), 1, 16).alias("row_key"))
    out = append_columns(rows.join(removed, "row_key", "left").select("doc", "removed"), cleaned, prepare)
    own = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    kept = [F.col("kept_words").alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in own]
    return out.select(*kept, "n_words", "n_removed")
