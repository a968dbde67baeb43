"""Conversation repair against a search through all edits.

The conversations are made up for the test, with faults on purpose.
"""

import hashlib
import random
import re

import pytest

from wellspring.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")
OPEN = re.compile(r"s?(ua)*u?")


def plain_repair(turns):
    """The result columns for turns of one conversation, in any order."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns))
    numbers = {n for known, n, _, _ in rows if known}
    counts = dict(gaps=max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, blank=0, duplicate=0, truncated=0)
    faults, seen = [], set()
    for _, _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
        if faults[-1]:
            counts[faults[-1]] += 1
    initials = [r[2][:1] for r in rows]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    best = []

    def search(at, cost, audit, done):
        kinds = "".join(role[:1] or " " for role, _ in done)
        if not OPEN.fullmatch(kinds) or (best and cost > best[0][0]):
            return
        if at == len(rows) and SOUND.fullmatch(kinds):
            best[:] = [min([*best, (cost, audit, done)])]
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                search(at, cost + 2, audit + "I", [*done, (role, "")])
        if at < len(rows):
            _, _, role, text = rows[at]
            search(at + 1, cost + 3, audit + "D", done)
            if faults[at] in ("", "truncated"):
                cut = int(faults[at] == "truncated")
                search(at + 1, cost + cut, audit + "K", [*done, (role, text)])
                for other in ("user", "assistant"):
                    search(at + 1, cost + 2 + cut, audit + "R", [*done, (other, text)])

    search(0, 0, "", [])
    cost, audit, done = best[0]
    return *counts.values(), cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()


def make_conversations(seed=0, number=150):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "and then", "é", "", " \t", None]
    out = {}
    for conv_id in range(number):
        turns = [(rng.choice([*range(9), None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
        out[2**60 + conv_id] = turns + turns[:1] * (conv_id % 3 == 0)
    return out


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repair_matches_a_search_through_all_edits(spark, batch):
    conversations = make_conversations(batch)
    rows = [(c, *turn, "own") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    rows += [(None, 1, "user", "Hi.", "own"), (None, 2, "assistant", "Hi.", "own")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = C.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    conversations[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    assert len(found) == len(conversations)
    for r in found:
        assert tuple(r)[1:] == plain_repair(conversations[r["conv_id"]]), conversations[r["conv_id"]]


def test_long_conversations_go_to_disk(monkeypatch):
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    turns[2000] = (2000, "assistant", "Turn 2000")
    whole = C._Conversation(1, C._Search())
    monkeypatch.setattr(C, "BUFFER_BYTES", 64)
    spilled = C._Conversation(1, C._Search())
    for turn, role, text in turns:
        for conversation in (whole, spilled):
            conversation.add(turn, role, text, "" if text[-1] == "." else "truncated")
    assert spilled.steps._rolled and spilled.texts._rolled and not whole.steps._rolled
    assert len(spilled.search.known) < 100
    result = whole.repaired()
    assert result == spilled.repaired()
    assert result[6:8] == (3, "K" * 2000 + "R" + "K" * 2999)


def test_no_conversations(spark):
    assert C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
