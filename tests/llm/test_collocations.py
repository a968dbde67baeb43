"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wellspring.llm import collocations as C


def make_documents() -> list[tuple]:
    """Random texts of few words, so that many phrases repeat, with odd rows among them."""
    rng = random.Random(11)
    words = ["New", "york", "city", "of", "the", "aé", "b-c", "x" * 40] + [f"w{i}" for i in range(12)]
    texts = []
    for _ in range(120):
        parts = rng.choices(words, weights=[6, 5, 4] + [1] * 17, k=rng.randint(1, 150))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", " ; "]) for w in parts))
    texts += texts[:20] + ["", None, " \n.", "word", "a " * 3000, "new york city " * 400]
    return [(t, rng.choice(["en", "de", None]), i) for i, t in enumerate(texts)]


def plain_collocations(rows, max_words, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k]: 0 for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for q, b in frequent.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    inside[q[i : i + k]] = max(inside[q[i : i + k]], b)
        for p, a in frequent.items():
            if inside.get(p, 0) >= a:
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, left, right, totals[lang], score))
    return out


@pytest.mark.parametrize("chunk_words", [2, 64])
def test_collocations_match_a_plain_count(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(C, "CHUNK_WORDS", chunk_words)
    rows = make_documents()
    docs = spark.createDataFrame(rows, "text string, lang string, phrase long")
    scored = C.collocations(docs, least=15)
    expected = plain_collocations(rows, 5, 15)
    assert expected and {tuple(r) for r in scored.collect()} == expected

    top = C.top_collocations(scored, 7).collect()
    for lang in ("en", "de", "und"):
        best = sorted((r for r in expected if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:7]
        assert [tuple(r)[2:] for r in sorted(top) if r["lang"] == lang] == [r[1:] for r in best]


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(C, "MAX_FILTER_BITS", 1024)
    monkeypatch.setattr(C, "FILTER_BITS_PER_PAIR", 1)
    rows = make_documents()
    docs = spark.createDataFrame(rows, "text string, lang string, phrase long")
    assert {tuple(r) for r in C.collocations(docs, least=3).collect()} == plain_collocations(rows, 5, 3)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
