"""Quality rules as a cascade: a text meets a rule only if all rules before it let it pass.

Which order is cheapest depends on the texts, so each task finds it for its own. It times
every rule on a sample of the texts it starts with, and puts first the rule that rejects
most of what is left per second. A text is kept if no rule rejects it, so the order changes
the time and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructType

from wellspring.llm.frames import append_columns
from wellspring.llm.words import SPACE, blocks

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 256

SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
WHITE_SPACE = " \t\n\v\f\r"

#: Columns that every text gets, in this order.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``measure`` lies above ``most``.

    ``measure`` takes the texts (never null) and their statistics by name, and returns a
    number for each text.
    """

    name: str
    measure: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]
    most: float


def _per_word(pattern: str) -> Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]:
    def measure(texts: pa.Array, statistics: dict[str, np.ndarray]) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) / np.maximum(statistics["n_words"], 1)

    return measure


def _per_line(pattern: str) -> Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]:
    def measure(texts: pa.Array, statistics: dict[str, np.ndarray]) -> np.ndarray:
        lines = 1 + pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False)
        return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) / lines

    return measure


def _stuttered(texts: pa.Array, statistics: dict[str, np.ndarray]) -> np.ndarray:
    """The share of words that only repeat the word before them."""
    share = np.zeros(len(texts))
    for block in blocks(texts):
        words = block.words()
        ids = words.ids(block.data)
        again = np.append(False, ids[1:] == ids[:-1])[: len(ids)]
        again[words.first[:-1][np.diff(words.first) > 0]] = False
        total = np.concatenate([[0], np.cumsum(again)])[words.first]
        share[block.rows] = np.diff(total) / np.maximum(np.diff(words.first), 1)
    return share


RULES = [
    Rule("symbols", lambda texts, s: s["n_symbols"] / np.maximum(s["n_words"], 1), 0.1),
    Rule("long words", lambda texts, s: s["word_chars"] / np.maximum(s["n_words"], 1), 15),
    Rule("repeated lines", lambda texts, s: s["n_dup_lines"] / (1 + pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False)), 0.5),
    Rule("capitals", _per_word(r"\p{Lu}{3,}"), 0.3),
    Rule("numbers", _per_word(r"\b[0-9]+\b"), 0.5),
    Rule("bullets", _per_line(r"(?m)^[ \t]*[-*•‣]"), 0.9),
    Rule("cut lines", _per_line(r"(?m)(\.\.\.|…)[ \t\r]*$"), 0.3),
    Rule("repeated words", _stuttered, 0.3),
    Rule("shouting", _per_word(r"[!?]{2,}"), 0.3),
]


def _repeated_words(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of 8 words that the text holds more than once."""
    covered = np.zeros(len(ids) + 1, np.int64)
    windows, size = ids, 1
    while size < WINDOW_WORDS and len(windows) > size:
        # Equal windows get equal numbers, so two of them make one of twice the length.
        _, windows = np.unique(windows[:-size] * (int(windows.max()) + 1) + windows[size:], return_inverse=True)
        size *= 2
    if size == WINDOW_WORDS:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        start = np.flatnonzero(text[: len(windows)] == text[WINDOW_WORDS - 1 :])
        _, group, count = np.unique(windows[start] * len(first) + text[start], return_inverse=True, return_counts=True)
        again = start[count[group] > 1]
        covered[again] += 1
        covered[again + WINDOW_WORDS] -= 1
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return total[first[1:]] - total[first[:-1]]


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text; a null counts as empty."""
    out = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for block in blocks(texts):
        words = block.words()
        # Bytes 0x80 to 0xBF continue a character.
        chars = np.concatenate([[0], np.cumsum(~SPACE[block.data] & ((block.data & 0xC0) != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOL[block.data])])
        out["n_words"][block.rows] = np.diff(words.first)
        out["word_chars"][block.rows] = np.diff(chars[block.offsets])
        out["n_symbols"][block.rows] = np.diff(symbols[block.offsets])
        out["n_repeat_words"][block.rows] = _repeated_words(words.ids(block.data), words.first)
    for row, text in enumerate(texts.to_pylist()):
        lines = [line for line in (text or "").split("\n") if line.strip(WHITE_SPACE)]
        out["n_dup_lines"][row] = len(lines) - len(set(lines))
    return out


def _rejected(rule: Rule, texts: pa.Array, statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.asarray(rule.measure(texts, statistics)) > rule.most


def order_rules(rules: list[Rule], texts: pa.Array, statistics: dict[str, np.ndarray], clock: Callable[[], float] = time.thread_time) -> list[Rule]:
    """The rules by how many of the sampled texts that are left each rejects per second."""
    verdicts, seconds = [], []
    for rule in rules:
        began = clock()
        verdicts.append(_rejected(rule, texts, statistics))
        seconds.append(max(clock() - began, 1e-9))
    order, left = [], np.ones(len(texts), bool)
    while len(order) < len(rules):
        # Where nothing more is rejected, the cheaper rule goes first.
        best = max((k for k in range(len(rules)) if k not in order), key=lambda k: ((verdicts[k] & left).sum() / seconds[k], -seconds[k]))
        order.append(best)
        left &= ~verdicts[best]
    return [rules[k] for k in order]


def passes(rules: list[Rule], texts: pa.Array, statistics: dict[str, np.ndarray], candidates: np.ndarray) -> np.ndarray:
    """Which ``candidates`` (a flag per text) no rule rejects; each rule sees what is left."""
    left = np.flatnonzero(candidates)
    for rule in rules:
        if not len(left):
            break
        left = left[~_rejected(rule, texts.take(pa.array(left)), {k: v[left] for k, v in statistics.items()})]
    out = np.zeros(len(texts), bool)
    out[left] = True
    return out


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents with the statistics of their text, ``base_failed`` and ``kept``.

    A text fails the base check with fewer than 20 words, or if over 30 percent of its words
    lie in word windows that it repeats; so null and empty texts fail. All others go through
    ``rules``. Each row is judged by its own text alone. Columns of the added names are
    replaced; other columns pass unchanged.
    """

    def prepare():
        order: list[Rule] = []

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            nonlocal order
            texts = batch.column("text").fill_null("")
            statistics = measure_texts(texts)
            words = statistics["n_words"]
            failed = (words < MIN_WORDS) | (100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
            sound = np.flatnonzero(~failed)
            if not order and len(sound):
                sample = sound[:: -(-len(sound) // SAMPLE_ROWS)]
                order = order_rules(rules, texts.take(pa.array(sample)), {k: v[sample] for k, v in statistics.items()})
            kept = passes(order, texts, statistics, ~failed)
            return [*(pa.array(statistics[name]) for name in STATISTICS), pa.array(failed), pa.array(kept)]

        return compute

    fields = StructType()
    for name in STATISTICS:
        fields = fields.add(name, LongType())
    return append_columns(docs, fields.add("base_failed", BooleanType()).add("kept", BooleanType()), prepare)
