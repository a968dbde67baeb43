"""Duplicate operators against plain Python on small documents with odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspring.llm import near_duplicates, repeated_passages
from wellspring.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from wellspring.llm.frames import components
from wellspring.llm.line_chunks import remove_repeated_chunks, split_lines
from wellspring.llm.near_duplicates import candidate_families, drop_near_duplicates, may_link, near_duplicate_groups, segment_keys, signature, size_classes, spare_keys
from wellspring.llm.repeated_passages import cut_passage, remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string"


def make_documents(seed: int = 5) -> list[tuple]:
    """Random texts with copies, edited copies, shared passages, and empty and null rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=20))
    texts = base + base[:5] + [t.replace(" ", "\n", 3) for t in base[:4]]
    for text in base[5:15] * 2:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
    texts += [f"{t} {passage} {t[::-1]}" for t in base[15:20]] + ["", None, " \n", "one", "ONE", "é é"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, base[2], None), (None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(make_documents(), SCHEMA)


def test_exact_duplicates(documents):
    found = mark_exact_duplicates(documents).collect()
    groups = {}
    for doc_id, text, _ in make_documents():
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    assert len(found) == len(make_documents())
    for r in found:
        members = by_hash[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min(members, key=lambda m: m[:2] + (m[2] or 0,))[2], len(members))
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter(dict.fromkeys(by_hash, 1))
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(by_hash)


@pytest.mark.parametrize("block_docs", [1024, 4])
def test_near_duplicates(documents, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    sets = {}
    for doc_id, text, _ in make_documents():
        w = (text or "").encode().lower().split()
        sets.setdefault(doc_id, frozenset(zip(w, w[1:], w[2:])) or (frozenset([tuple(w)]) if w else frozenset()))
    del sets[None]
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and len(a & b) * 100 >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = [r for r in near_duplicate_groups(documents, 3, 90).collect() if r["doc_id"] is not None]
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("percent", "size", "more"), [(80, 4, 1), (80, 8, 2), (80, 40, 10), (90, 9, 1), (90, 90, 10)])
def test_linked_sets_share_a_key(percent, size, more):
    rng = np.random.default_rng(size)
    for _ in range(3000):
        larger = rng.integers(0, 2**64, size + more, dtype=np.uint64)
        keys = [segment_keys(np.sort(s), percent, *size_classes(percent)) for s in (larger, larger[:size])]
        assert len(np.intersect1d(*keys))


@pytest.mark.parametrize(("percent", "size", "more"), [(80, 8, 2), (80, 40, 10), (80, 300, 75), (90, 90, 10), (90, 700, 70)])
def test_linked_sets_share_more_keys_than_are_spare(percent, size, more):
    rng = np.random.default_rng(size)
    for _ in range(300):
        larger = rng.integers(0, 2**64, size + more, dtype=np.uint64)
        left = []
        for shingles in (np.sort(larger), np.sort(larger[:size])):
            keys = segment_keys(shingles, percent, *size_classes(percent))
            spare = spare_keys(shingles, percent, *size_classes(percent))[: len(keys)]
            # Whatever the order of keys is, each set leaves out its last ones.
            left.append(np.concatenate([np.sort(keys[spare == n])[: np.count_nonzero(spare == n) - n] for n in set(spare.tolist())]))
        assert len(np.intersect1d(*left))


def test_common_phrases_make_no_family(spark):
    rng = random.Random(3)
    phrases = [" ".join(f"p{i}x{k}" for k in range(12)) for i in range(40)]
    texts = [" ".join(f"{phrases[(i + j) % 40]} " + " ".join(f"w{rng.random()}" for _ in range(60)) for j in range(4)) for i in range(200)]
    copies = [f"{t} end" for t in texts[:3]]
    frame = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    families = Counter(r["family"] for r in candidate_families(frame, 5, 80).collect())
    assert sorted(families.values()) == [2, 2, 2]


def test_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(5)
    for size in (1, 9, 600, 5000):
        a = np.sort(rng.integers(0, 2**64, size, dtype=np.uint64))
        b = np.sort(np.append(a[: -(-size * 9 // 10)], rng.integers(0, 2**64, size // 20, dtype=np.uint64)))
        common = len(np.intersect1d(a, b))
        bits = signature(a), size, signature(b), len(b)
        assert may_link(*bits, 80) and may_link(*bits, common * 100 // (size + len(b) - common))
        other = np.sort(rng.integers(0, 2**64, size, dtype=np.uint64))
        assert size < 9 or not may_link(signature(a), size, signature(other), size, 80)


def test_rows_without_their_own_id_are_judged_by_text(spark):
    long = " ".join(f"w{i}" for i in range(60))
    different = [(1, "one text"), (1, "another, longer text"), (None, "a third"), (None, "a fourth text"), (7, long), (7, "shares an id")]
    copies = [(None, "a third"), (2, "one text"), (1, "another, longer text")]
    near = [(7, f"{long} more"), (None, f"{long} end"), (None, f"{long} stop")]
    kept = drop_exact_duplicates(spark.createDataFrame(different + copies + near, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(different + near)
    left = Counter(map(tuple, drop_near_duplicates(kept).collect()))
    assert left - Counter(different[:4] + different[5:]) in (Counter([different[4]]), Counter([near[0]])) and left.total() == 6


@pytest.mark.parametrize("phrase_passages", [500, 1])
def test_repeated_passages(documents, monkeypatch, phrase_passages):
    monkeypatch.setattr(repeated_passages, "PHRASE_PASSAGES", phrase_passages)
    split = [(i, (t or "").encode().split()) for i, t, _ in make_documents()]
    windows = Counter(tuple(w[k : k + 12]) for _, w in split for k in range(len(w) - 11))
    expected = Counter()
    for doc_id, words in split:
        gone = {k + i for k in range(len(words) - 11) if windows[tuple(words[k : k + 12])] > 1 for i in range(12)}
        expected[doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    named = documents.withColumnsRenamed({"kept": "removed"}).withColumns({"row_key": F.lit("a"), "own.row": F.lit("b"), "N_Words": F.lit("c")})
    found = remove_repeated_passages(named, 12)
    assert found.columns == ["doc_id", "text", "removed", "row_key", "own.row", "n_words", "n_removed"]
    assert {(r["row_key"], r["own.row"]) for r in found.collect()} == {("a", "b")}
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "text").collect())) == expected


@pytest.mark.parametrize(("size", "length"), [(8, 35), (8, 12), (22, 35), (34, 35), (5, 6)])
def test_parts_of_a_passage_hold_their_phrase(size, length):
    longer = size + (length - size + 1) // 2
    for at in range(length - size + 1):
        for windows in range(1, at + 2):
            words = [b"w"] * (windows + length - 1)
            if at + size > length:
                continue
            parts = cut_passage(words, at, size, length)
            assert [w for first, end, _ in parts for w in range(first, end)] == list(range(windows))
            assert all(end - 1 <= place and place + longer <= first + length for first, end, place in parts)


def test_repeated_lines(spark):
    rng = random.Random(2)
    own = lambda: [f"line {rng.random()}" for _ in range(rng.randint(1, 9))]
    runs = [[f"shared {i} {k}" for k in range(3 + i % 8)] for i in range(100)]
    texts = ["\n".join(own() + run + own()) for run in runs] + ["\n\n".join(own() + run + own() * (i % 2)) for i, run in enumerate(runs)]
    texts += ["", None, "\n\n", "one", "x\nx\nx\nx", texts[0], "\n".join(f"long {k}" for k in range(50_000))]
    assert all("".join(split_lines(t)) == (t or "") for t in texts)
    rows = [(i, t, "a", "b", 3) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, repeated string, own_row string, N_Lines int").withColumnRenamed("own_row", "own.row")
    found = remove_repeated_chunks(frame).orderBy("doc_id").collect()
    assert found[0] == found[1] and len(found) == len(rows) + 1 and found[0]["own.row"] == "b" and found[0]["repeated"] == "a"
    left = [r["text"] for r in found[1:]]
    # The first copies stay whole; of the second ones, all repeated lines go and no others.
    assert left[:100] == texts[:100]
    for before, after in zip(texts[100:200], left[100:200]):
        assert [x for x in before.split("\n") if x.startswith("line")] == [x for x in after.split("\n") if x]
    assert left[200:] == ["", None, "\n\n", "one", "x\n", "", texts[-1]]


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (mark_exact_duplicates, near_duplicate_groups, remove_repeated_passages, remove_repeated_chunks):
        assert operator(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    smallest = spark.range(61).agg(F.min(F.xxhash64("id"))).first()[0]
    assert {r["component"] for r in components(chain).collect()} == {smallest}
