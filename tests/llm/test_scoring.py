"""Language, toxicity, model scores, leaks, mixing and archives on small rows."""

import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from wellspring.llm import lm_scoring
from wellspring.llm.decontamination import Pattern, find_leaks, normalise
from wellspring.llm.language_id import identify_languages, learn_languages
from wellspring.llm.lm_scoring import PRIOR, score_documents
from wellspring.llm.mixing import mix_sources
from wellspring.llm.toxicity import Chain, Field, learn_toxicity, tag_toxicity
from wellspring.llm.warc import _file_system, read_pages, write_pages
from wellspring.session import work_dir


def sentences(letters: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(30)) for _ in range(count)]


def edit_distance(item: str, text: str) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 15))) for low in (1, 0))
        assert Pattern(item).best(text) == edit_distance(item, text)


def test_leaks(spark):
    items = sentences("abcdefgh", 3, 1)
    other = sentences("abcdefgh", 1, 9)[0]
    altered = items[0].upper().replace(" ", " !! ")[:-2] + "zz"
    docs = [(1, f"{other} {altered} {other}", 7), (2, other, 7), (3, None, 7), (4, "", 7), (5, items[1] + items[2], 7)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"), spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string"))
    leaks = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()}
    assert leaks == {1: [0], 2: [], 3: [], 4: [], 5: [1, 2]}


def test_leaks_match_a_search_by_edit_distance(spark):
    rng = random.Random(8)
    items = [(k, "".join(rng.choices("abcd ", k=size)).strip()) for k, size in enumerate([1, 2, 5, 15, 39, 40, 55, 80, 80])]
    items += [(None, "short answer 42"), (20, " ?! ")]
    texts = [None, "", "its short answer, 42!", "short answer 421", "ashort answer 42"]
    for _ in range(60):
        leaked = list(normalise(rng.choice(items)[1]))
        for _ in range(rng.randint(0, 5)):
            leaked.insert(rng.randint(0, len(leaked)), rng.choice("abcd "))
        texts.append("".join(rng.choices("abcd ", k=30)) + " " + "".join(leaked) + rng.choice([" ", "x"]) + "".join(rng.choices("abcd ", k=30)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {(x["item_id"], x["errors"]) for x in r["leaks"]} for r in find_leaks(docs, spark.createDataFrame(items + items[:3], "item_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        expected = set()
        for item_id, item in items:
            item, plain = normalise(item), normalise(text)
            if 0 < len(item) < 40 and f" {item} " in f" {plain} ":
                expected.add((item_id, 0))
            elif len(item) >= 40 and (errors := edit_distance(item, plain)[0]) <= int(len(item) * 0.06):
                expected.add((item_id, errors))
        assert found[doc_id] == expected, text
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0").count() == 0


def test_languages(spark):
    rows = [(t, lang) for lang, letters in (("aa", "abcdef"), ("zz", "uvwxyz")) for t in sentences(letters, 20, 4)]
    model = learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("abc", None)], "text string, lang string"))
    tests = [("bad cafe", "aa"), ("ZUWXY vuz", "zz"), ("12 !", "und"), ("", "und"), (None, "und"), ("A.", "aa")]
    found = identify_languages(spark.createDataFrame(tests, "text string, lang string"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["lang_score"] <= 1 for r in found)


def test_only_texts_of_no_learned_language_are_dropped(spark):
    known, foreign = sentences("abcdef", 20, 4), sentences("стуфхц", 1, 4)[0]
    rows = [*((t, "aa") for t in known), (known[0], None), (foreign, None), ("12 !", None), (None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == sorted([*rows[:20], (known[0], "aa")])
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["text"] for r in known_language(spark, unlabelled, "").collect()) == sorted([*known, known[0], foreign])


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    for _ in range(20):
        n, weights = int(rng.integers(1, 8)), rng.normal(0, 1.5, 5)
        kinds = rng.integers(-1, 3, n)
        at = np.flatnonzero(kinds >= 0)
        total, toxic = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            score = sum((weights[1] if i and tags[i - 1] else weights[0]) + (weights[2 + kinds[i]] if kinds[i] >= 0 else 0) for i in range(n) if tags[i])
            total += np.exp(score)
            toxic += np.exp(score) * np.array(tags)
        found, log_total = Field(weights).marginals(Chain(np.array([0, len(at)]), kinds[at], np.diff(at, prepend=-1), at, np.array([n])))
        assert np.allclose(found, (toxic / total)[at]) and np.allclose(log_total, np.log(total))


def test_toxicity(spark):
    # "vile" and "foul" are the toxic words of these made-up documents.
    plain = sentences("abcdefgh", 300, 6)
    docs = [(i, f"{t} vile, foul {t}" if i % 5 == 0 else t) for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    frame = spark.createDataFrame([*docs, (900, ""), (901, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in tag_toxicity(frame, learn_toxicity(frame, labels)).collect()}
    assert all((found[i]["toxicity"] >= 0.5) == (i % 5 == 0) for i in range(300))
    assert found[250]["toxic_words"] == [30, 31] and found[901]["toxicity"] == found[900]["toxicity"] < 0.3


def test_words_of_toxic_documents_only_are_evidence(spark):
    # The toxic words of these made-up documents stand in four of them each.
    plain = sentences("abcdefgh", 300, 8)
    docs = [(i, f"{t} {('vile', 'foul', 'nasty', 'grim')[i // 10 % 4]}" if i % 10 == 0 and i < 160 else t) for i, t in enumerate(plain)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0 and i < 160)) for i in range(300)], "doc_id long, toxic int")
    found = tag_toxicity(frame, learn_toxicity(frame, labels)).where("doc_id % 10 = 0 AND doc_id < 160").collect()
    assert [r["toxic_words"] for r in found] == [[30]] * 16


def plain_losses(text: str, corpus: list[str], vocabulary: set[str]) -> float:
    """Mean loss of a text's words by a model that is counted word by word."""
    split = [t.lower().split() for t in corpus]
    single, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in itertools.pairwise(t))
    alone = lambda w: (single[w] + 1) / (single.total() + len(vocabulary) + 1)
    words = text.lower().split()
    chances = [alone(words[0])] + [(pairs[a, b] + PRIOR * alone(b)) / (single[a] + PRIOR) for a, b in itertools.pairwise(words)]
    return -sum(map(math.log, chances)) / len(words)


@pytest.mark.parametrize("task_words", [500_000, 50])
def test_losses_match_a_plain_model(spark, monkeypatch, task_words):
    monkeypatch.setattr(lm_scoring, "TASK_WORDS", task_words)
    rng = random.Random(7)
    some = lambda n: [" ".join(rng.choices("red Red green blue one two three é x1 x2".split(), k=rng.randint(1, 30))) for _ in range(n)]
    target, docs, other = some(20), [*some(40), "once seen pair"], [*some(10), "never met words"]
    docs += docs[:3]
    frame = lambda texts: spark.createDataFrame([(k % 50, t, k, "x", "y") for k, t in enumerate([*texts, "", " \n", None])], "doc_id long, text string, place long, row_key string, N_Words string")
    vocabulary = {w for t in target + docs for w in t.lower().split()}
    for asked, background in ((docs, None), (other, frame(docs))):
        found = score_documents(frame(asked), frame(target), background).orderBy("place").collect()
        assert [r["n_words"] for r in found] == [*(len(t.split()) for t in asked), 0, 0, 0]
        assert [r["loss_difference"] for r in found[-3:]] == [None] * 3 and found[0]["row_key"] == "x"
        for text, r in zip(asked, found):
            expected = plain_losses(text, target, vocabulary), plain_losses(text, docs, vocabulary)
            assert np.allclose([r["target_loss"], r["background_loss"], r["loss_difference"]], [*expected, expected[0] - expected[1]])


def test_blocks_hold_all_texts_in_order(monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 60)
    monkeypatch.setattr(lm_scoring, "PIECE_BYTES", 100)
    rng = random.Random(5)
    texts = [None, "", *(" ".join(rng.choices("red green blue one two".split(), k=rng.choice([0, 3, 20, 90]))) for _ in range(60)), " "]
    keys = [bytes([k]) * 32 for k in range(len(texts))]
    batches = [pa.record_batch([pa.array(keys[k : k + 25]), pa.array(texts[k : k + 25], pa.string())], ["row_key", "text"]) for k in range(0, len(texts), 25)]
    found, places = [], {}
    blocks = [row for part in lm_scoring._pack(iter(batches)) for row in part.to_pylist()]
    for row in blocks:
        first = lm_scoring._values(row["first"], np.int64)
        words = np.cumsum(lm_scoring._values(row["vocabulary"], np.uint64))[lm_scoring._values(row["codes"], np.uint32)]
        assert len(words) == row["n_words"] == first[-1]
        found += [words[a:b].tolist() for a, b in zip(first, first[1:])]
    expected = [(text or "").split() for text in texts]
    order = list(dict.fromkeys(itertools.chain(*expected)))
    assert len(blocks) > 5 and b"".join(row["row_keys"] for row in blocks) == b"".join(keys)
    assert [[places.setdefault(word, len(places)) for word in text] for text in found] == [[order.index(word) for word in text] for text in expected]


def test_packing_takes_little_memory():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(4_000)]
    batch = pa.record_batch([pa.array([b"k" * 32] * len(texts)), pa.array(texts)], ["row_key", "text"])
    tracemalloc.start()
    try:
        sizes = [n for part in lm_scoring._pack(iter([batch])) for n in part.column("n_words").to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 1_200_000


def test_losses_without_corpora(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(empty, empty).count() == 0
    found = score_documents(spark.createDataFrame([(1, "a b")], empty.schema), empty, empty).first()
    assert found["target_loss"] == found["background_loss"] and found["n_words"] == 2


def test_mixture(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") < 3600, "big").when(F.col("id") < 3950, "small").alias("source"))
    drawn = mix_sources(docs, F.lit("web"), {("web", "en", "small"): 2.0}, 0.5, 2).groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("epoch"))
    found = {r["source"]: (r["n"], r["epoch"]) for r in drawn.collect()}
    # 8,000 tokens: both small sources run out after two epochs, the big one takes the rest.
    assert found == {None: (400, 2), "small": (2800, 2), "big": (4800, 1)}
    assert mix_sources(docs.limit(0), F.lit("web"), {}).count() == 0


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/b c", page), (2, None, page), (3, "http://x", "short"), (4, "http://y", "short"), (5, None, None), (None, None, page)]
    rows += [(i, f"http://z/{i}", f"{page} {i}") for i in range(10, 60)]
    archives = write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), work_dir(spark, "archives"))
    found = {r["page_id"]: r for r in read_pages(archives).collect()}
    assert len(found) == len(rows) and (found[1]["record_type"], found[1]["refers_to"], found[1]["payload"]) == ("revisit", 2, None)
    assert found[1]["payload_digest"] == found[2]["payload_digest"] and found[1]["payload_bytes"] == len(page.encode())
    assert all(bytes(found[i]["payload"]).decode() == (html or "") for i, _, html in rows if i not in (1,))


def test_archives_take_the_names_that_spark_gives_to_s3():
    for scheme in ("s3", "s3a", "s3n"):
        system, path = _file_system(f"{scheme}://bucket/archives/a.warc.zst?region=us-east-1")
        assert (system.type_name, path) == ("s3", "bucket/archives/a.warc.zst")


def test_missing_columns_are_errors(spark):
    with pytest.raises(Exception, match="text"):
        find_leaks(spark.range(1), spark.createDataFrame([(1, "x" * 50)], "item_id long, text string")).collect()
