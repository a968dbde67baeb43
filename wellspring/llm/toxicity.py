"""Toxicity tagging with a linear-chain conditional random field.

The field tags each word as toxic or clean. It is trained on labelled tokens: in
documents labelled toxic, the words that are much more frequent there than in clean
documents count as toxic, all other tokens as clean. Words fall into a few evidence
classes by that log-odds ratio, so the field has only a handful of parameters: one per
evidence class, one for entering a toxic span and one for staying in it.

Forward-backward marginals give each word's probability of being toxic. A document's
score is a logistic function of them, and its offending words are those above one half.

Most words carry no evidence. Runs of them only multiply the chain by the same 2 x 2
matrix, so they are passed over with its power; the result is exact for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from wellspring.llm.frames import append_columns
from wellspring.llm.words import Block, blocks

#: Labelled documents to learn from, at most; those with the smallest hashes are taken.
TRAINING_DOCS = 20_000
#: Lower bounds of the evidence classes, in log-odds.
EVIDENCE = np.array([2.0, 3.5, 5.0])
#: A word is evidence only when the likelihood ratio of its share in toxic and clean
#: documents is as large as that of a normal variable so many standard deviations out.
SIGNIFICANCE = 4.0
MIN_DOCS = 4

_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[ord("a") : ord("z") + 1] = False
_NOT_LETTERS[0x80:] = False


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words (runs of letters) and where each text's words start."""
    words = block.words(_NOT_LETTERS)
    return words.hashes(block.data).view(np.int64), words.first


def _likelihood_ratio(toxic: Column, both: Column, toxic_docs: int, docs: int) -> Column:
    """The G statistic of a word in ``toxic`` of the toxic documents and ``both`` of all.

    Unlike the log-odds' standard error it holds for words that no clean document has.
    """

    def x_log_x(x: Column) -> Column:
        return x * F.log(F.greatest(x, F.lit(1)))

    cells = [toxic, both - toxic, toxic_docs - toxic, docs - toxic_docs - both + toxic, F.lit(docs)]
    margins = [both, docs - both, F.lit(toxic_docs), F.lit(docs - toxic_docs)]
    return 2 * (sum(map(x_log_x, cells)) - sum(map(x_log_x, margins)))


@dataclass
class Chain:
    """Texts as their evidence words: ``kind[i]`` is a word's class and ``gap[i]`` the
    number of words since the previous evidence word, or since the text's start."""

    first: np.ndarray
    kind: np.ndarray
    gap: np.ndarray
    place: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, block: Block, words: np.ndarray, kinds: np.ndarray) -> Chain:
        hashes, first = _hashes(block)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1) if len(words) else np.zeros(len(hashes), np.int64)
        hits = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, np.int64)
        starts = np.searchsorted(hits, first)
        place = hits - np.repeat(first[:-1], np.diff(starts))
        gap = np.diff(place, prepend=-1)
        opening = starts[:-1][starts[:-1] < starts[1:]]
        gap[opening] = place[opening] + 1
        return cls(starts, kinds[at[hits]], gap, place, np.diff(first))


class Field:
    """The chain's parameters: ``enter`` and ``stay``, then a weight per class."""

    def __init__(self, weights: np.ndarray):
        self.enter, self.stay = weights[:2]
        self.evidence = weights[2:]
        plain = np.exp([[0.0, self.enter], [0.0, self.stay]])
        values, vectors = np.linalg.eig(plain)
        self.largest = values.max()
        self.ratio, self.left, self.right = values / self.largest, vectors, np.linalg.inv(vectors)

    def _run(self, length: np.ndarray) -> np.ndarray:
        """The neutral step's power for each length, scaled by its largest eigenvalue."""
        return np.einsum("ij,nj,jk->nik", self.left, self.ratio ** length[:, None], self.right)

    def marginals(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """Per evidence word its probability of being toxic; per text its log partition.

        All texts advance together, one evidence word at a time.
        """
        count = np.diff(chain.first)
        step = self._run(chain.gap - 1.0)
        step = step @ np.exp([[0.0, self.enter], [0.0, self.stay]]) / self.largest
        step[:, :, 1] *= np.exp(self.evidence[chain.kind])[:, None]
        last = chain.sizes - np.where(count > 0, chain.place[np.maximum(chain.first[1:] - 1, 0)] + 1, 0) if len(chain.place) else chain.sizes
        tail = self._run(last.astype(float)).sum(2)
        order = np.argsort(-count, kind="stable")
        reach = np.searchsorted(-count[order], -np.arange(1, count.max(initial=0) + 1), "right")
        forward = np.zeros((len(chain.kind), 2))
        state = np.tile([1.0, 0.0], (len(count), 1))
        log_total = chain.sizes * np.log(self.largest)
        for i, n in enumerate(reach):
            text = order[:n]
            at = chain.first[text] + i
            new = np.einsum("ni,nij->nj", state[text], step[at])
            scale = new.sum(1)
            state[text] = forward[at] = new / scale[:, None]
            log_total[text] += np.log(scale)
        log_total += np.log((state * tail).sum(1))
        toxic = np.zeros(len(chain.kind))
        back = tail
        for i in range(len(reach) - 1, -1, -1):
            text = order[: reach[i]]
            at = chain.first[text] + i
            both = forward[at] * back[text]
            toxic[at] = both[:, 1] / both.sum(1)
            new = np.einsum("nij,nj->ni", step[at], back[text])
            back[text] = new / new.sum(1)[:, None]
        return toxic, log_total

    def likelihood(self, chain: Chain, tagged: np.ndarray) -> float:
        """Log-likelihood of a tagging; words without evidence are tagged clean."""
        goes_on = np.zeros(len(tagged), bool)
        goes_on[1:] = tagged[:-1] & (chain.gap[1:] == 1)
        goes_on[chain.first[:-1][chain.first[:-1] < len(tagged)]] = False
        weight = self.evidence[chain.kind] + np.where(goes_on, self.stay, self.enter)
        return float(weight[tagged].sum() - self.marginals(chain)[1].sum())


def _train(chain: Chain, toxic_text: np.ndarray) -> np.ndarray:
    """Maximum-likelihood weights by Newton steps on a numeric gradient."""
    tagged = np.repeat(toxic_text, np.diff(chain.first))
    weights = np.concatenate([[-4.0, -2.0], np.arange(2.0, 2.0 + len(EVIDENCE))])
    size = len(weights)

    def value(w: np.ndarray) -> float:
        return Field(w).likelihood(chain, tagged) - 0.05 * float(w @ w)

    h = 1e-3
    best = value(weights)
    for _ in range(15):
        unit = np.eye(size) * h
        up = np.array([value(weights + e) for e in unit])
        down = np.array([value(weights - e) for e in unit])
        gradient = (up - down) / (2 * h)
        curvature = np.maximum(-(up + down - 2 * best) / h**2, 1e-3)
        step = np.clip(gradient / curvature, -2, 2)
        while (new := value(weights + step)) < best and np.abs(step).max() > 1e-4:
            step = step / 2
        if new - best < 1e-3:
            break
        weights, best = weights + step, new
    return weights


def _features(chain: Chain, toxic: np.ndarray) -> np.ndarray:
    """Per text: 1, log expected toxic words, the largest marginal."""
    total = np.concatenate([[0], np.cumsum(toxic)])
    expected = np.maximum(total[chain.first[1:]] - total[chain.first[:-1]], 0)
    largest = np.zeros(len(expected))
    np.maximum.at(largest, np.repeat(np.arange(len(expected)), np.diff(chain.first)), toxic)
    return np.stack([np.ones(len(expected)), np.log1p(expected), largest], 1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


@dataclass
class ToxicityModel:
    words: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on documents (``doc_id, text``) with labels (``doc_id, toxic``).

    At most ``training_docs`` labelled documents are used, chosen by a hash of their id.
    Their texts are read where they are; the driver receives the evidence words (each in
    at least one in a thousand toxic documents) and the places where they occur.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("is_toxic"))
    sample = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    training = docs.select("doc_id", "text").join(sample, "doc_id").select("is_toxic", "text")

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(pc.utf8_lower(batch.column("text"))):
                hashes, first = _hashes(block)
                found = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                label = np.repeat(batch.column("is_toxic")[block.rows].to_numpy(), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(label.astype(np.int32))], ["word", "is_toxic"])

    sizes = training.groupBy().agg(F.sum("is_toxic"), F.count("*")).first()
    toxic_docs, clean_docs = (sizes[0] or 0), sizes[1] - (sizes[0] or 0)
    if not toxic_docs or not clean_docs:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(2 + len(EVIDENCE)), np.array([np.log((toxic_docs + 0.5) / (clean_docs + 0.5)), 0, 0]))
    counts = training.mapInArrow(documents_with, "word long, is_toxic int").groupBy("word").agg(F.sum("is_toxic").alias("t"), F.count("*").alias("n"))
    t, c = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(t / (toxic_docs + 1 - t)) - F.log(c / (clean_docs + 1 - c))
    ratio = _likelihood_ratio(F.col("t"), F.col("n"), toxic_docs, toxic_docs + clean_docs)
    strong = counts.where((F.col("t") >= MIN_DOCS) & (F.col("t") * 1000 >= toxic_docs)).select("word", odds.alias("odds"), ratio.alias("ratio"))
    evidence = strong.where((F.col("odds") >= float(EVIDENCE[0])) & (F.col("ratio") >= SIGNIFICANCE**2)).toPandas().sort_values("word")
    words = evidence.word.to_numpy(np.int64)
    kinds = np.searchsorted(EVIDENCE, evidence.odds.to_numpy(), "right") - 1

    def evidence_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(pc.utf8_lower(batch.column("text"))):
                chain = Chain.read(block, words, kinds)
                lists = [pa.ListArray.from_arrays(chain.first.astype(np.int32), x.astype(np.int64)) for x in (chain.kind, chain.gap, chain.place)]
                yield pa.RecordBatch.from_arrays([batch.column("is_toxic")[block.rows], pa.array(chain.sizes), *lists], ["is_toxic", "size", "kind", "gap", "place"])

    rows = training.mapInArrow(evidence_of, "is_toxic int, size long, kind array<long>, gap array<long>, place array<long>").toPandas()
    join = lambda name: np.concatenate([*rows[name], np.zeros(0, np.int64)]).astype(np.int64)
    chain = Chain(np.concatenate([[0], np.cumsum(rows.kind.map(len))]), join("kind"), join("gap"), join("place"), rows["size"].to_numpy())
    is_toxic = rows.is_toxic.to_numpy() == 1
    weights = _train(chain, is_toxic)
    scale = _logistic(_features(chain, Field(weights).marginals(chain)[0]), is_toxic.astype(float))
    return ToxicityModel(words, kinds, weights, scale)


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``toxicity`` (0 to 1) and ``toxic_words``.

    ``toxic_words`` lists the positions of the offending words, counted from 0 over the
    text's runs of letters. A null or empty text has none and the score of a text without
    evidence. Columns of those names are replaced; other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        learned = shared.value
        field = Field(learned.weights)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            scores, places = [np.zeros(0)], [pa.array([], pa.list_(pa.int64()))]
            for block in blocks(pc.utf8_lower(batch.column("text"))):
                chain = Chain.read(block, learned.words, learned.kinds)
                toxic = field.marginals(chain)[0]
                scores.append(1 / (1 + np.exp(-_features(chain, toxic) @ learned.scale)))
                offending = toxic > 0.5
                ends = np.concatenate([[0], np.cumsum(offending)])[chain.first]
                places.append(pa.ListArray.from_arrays(ends.astype(np.int32), chain.place[offending].astype(np.int64)))
            return [pa.array(np.concatenate(scores)), pa.concat_arrays(places)]

        return compute

    return append_columns(docs, StructType().add("toxicity", DoubleType()).add("toxic_words", ArrayType(LongType())), prepare)
