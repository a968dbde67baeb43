"""Text statistics against plain Python, and the cascade against all rules at once."""

import random
import re

import numpy as np
import pyarrow as pa

from wellspring.llm.quality_rules import RULES, STATISTICS, Rule, judge_quality, measure_texts, order_rules, passes


def make_texts() -> list:
    rng = random.Random(3)
    words = ["der", "née", "A%", "###", "LOUD", "x" * 30, "42", "…", "日本"] + [f"w{i}" for i in range(30)]
    texts = []
    for k in range(150):
        pool = [words, words[:4], words[9:]][k % 3]
        texts.append("".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\n \n"]) for _ in range(rng.randint(1, 120))))
    phrase = " ".join(f"p{i}" for i in range(8))
    return texts + [None, "", " \n ", phrase, f"{phrase} {phrase}", f"{phrase} q {phrase}\n{phrase}", "same line\n" * 50, "long " * 300_000]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows, repeated = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            repeated.update(p + k for p in places for k in range(8))
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python():
    texts = make_texts()
    found = measure_texts(pa.array(texts, pa.string()))
    assert list(zip(*(found[name].tolist() for name in STATISTICS))) == [plain_statistics(t) for t in texts]


def test_each_verdict_is_that_of_all_rules(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts) and 0 < sum(r["kept"] for r in rows) < len(texts)
    for r in rows:
        n_words, *_, n_repeated = numbers = plain_statistics(texts[r["doc_id"]])
        assert tuple(r[name] for name in STATISTICS) == numbers
        assert r["base_failed"] == (n_words < 20 or 100 * n_repeated > 30 * n_words)
        one = {name: np.array([value]) for name, value in zip(STATISTICS, numbers)}
        rejected = any(rule.measure(pa.array([texts[r["doc_id"]] or ""]), one)[0] > rule.most for rule in RULES)
        assert r["kept"] == (not r["base_failed"] and not rejected)
    assert judge_quality(docs.limit(0)).count() == 0


def test_rules_go_by_rejections_per_second_and_see_only_what_is_left():
    now, seen = [0.0], []

    def rule(name, cost, rejects):
        def measure(texts, statistics):
            now[0] += cost * len(texts)
            seen.append((name, len(texts)))
            return np.array([t.as_py() in rejects for t in texts], float)

        return Rule(name, measure, 0.5)

    # "b" rejects most, but "a" does nearly as much for a tenth of the time; "c" then adds nothing.
    rules = [rule("c", 1, "pq"), rule("b", 10, "pqrs"), rule("a", 1, "pqr")]
    texts = pa.array(list("pqrstuvw"))
    order = order_rules(rules, texts, {}, lambda: now[0])
    assert [r.name for r in order] == ["a", "b", "c"]
    seen.clear()
    assert passes(order, texts, {}, np.ones(8, bool)).tolist() == [False] * 4 + [True] * 4
    assert seen == [("a", 8), ("b", 5), ("c", 4)]
