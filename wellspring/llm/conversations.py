"""Repair of conversation structure by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted with an empty
text; the cheapest edits that make a conversation sound are found turn by turn.

The turns are brought together by conversation and sorted there. What the search has to
remember after a turn is the cheapest way to each of four states (nothing yet, system, user
or assistant last), so it goes through a conversation of any length, over any number of
batches. How each state was reached takes four bytes a turn. These and the texts wait in
buffers, which move to the executor's disk when a conversation outgrows them, until the end
of the conversation tells which edits were right.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing kept yet, and the kind of the last turn. ``NEXT[state]`` lists the turns
#: that may follow, by initial, with the state that each leads to.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
SOUND = (EMPTY, ASSISTANT)

#: Texts and steps of a conversation beyond this many bytes go to disk.
BUFFER_BYTES = 8 << 20
_UNREACHED = 1 << 30
#: What a state allows can be had from any other for two insertions and a deletion, so a state
#: that cost more than that above the cheapest one is given up.
_MOST_BEHIND = 2 * INSERT + DELETE


def _insertion(state: int) -> tuple[str, int]:
    """The one user or assistant turn that may follow a state, and the state after it."""
    return next((initial, after) for initial, after in NEXT[state].items() if initial in ROLES)


def _edits(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """The ways past one turn from a state: edits, their cost and the state after them."""
    cost, inserted = 0, ""
    for _ in range(3):
        yield inserted + "D", cost + DELETE, state
        if fault in ("", "truncated"):
            extra = TRUNCATED if fault else 0
            if initial in NEXT[state]:
                yield inserted + "K", cost + extra, NEXT[state][initial]
            yield inserted + "R", cost + RETYPE + extra, _insertion(state)[1]
        cost, inserted, state = cost + INSERT, inserted + "I", _insertion(state)[1]


#: Every way past a turn, numbered so that it fits a byte together with the state before.
EDITS = sorted("I" * n + last for n in range(3) for last in "DKR")


class _Search:
    """Costs and ranks of the four states after the turns so far.

    A state's rank orders the states by their edits so far, smallest first. Costs count from
    the cheapest state, so few different situations occur, and each is worked out once.
    """

    START = ((0, _UNREACHED, _UNREACHED, _UNREACHED), (0, 1, 2, 3))

    def __init__(self):
        self.known: dict[tuple, tuple] = {}

    def step(self, situation: tuple, initial: str, fault: str) -> tuple[tuple, int, bytes]:
        """The situation after a turn, what its cheapest state added, and one byte a state:
        16 times the number of the edits there, plus the state before them."""
        key = situation, initial, fault
        if key not in self.known:
            costs, ranks = situation
            best: list[tuple] = [(_UNREACHED, 0, 0, 0)] * 4
            for state in range(4):
                if costs[state] < _UNREACHED:
                    for edits, cost, after in _edits(state, initial, fault):
                        best[after] = min(best[after], (costs[state] + cost, ranks[state], EDITS.index(edits), state))
            least = min(b[0] for b in best)
            order = sorted(range(4), key=lambda q: best[q][1:])
            after = tuple(b[0] - least if b[0] - least <= _MOST_BEHIND else _UNREACHED for b in best)
            self.known[key] = (after, tuple(order.index(q) for q in range(4))), least, bytes(16 * b[2] + b[3] for b in best)
        return self.known[key]

    @staticmethod
    def finish(situation: tuple) -> tuple[int, int, str]:
        """The state that the cheapest sound conversation ends from, the cost from there
        (counted from the cheapest state) and the turns inserted at the end."""
        ends = []
        for state, (cost, rank) in enumerate(zip(*situation)):
            inserted, after = "", state
            while after not in SOUND:
                inserted, after = inserted + "I", _insertion(after)[1]
            if cost < _UNREACHED:
                ends.append((cost + INSERT * len(inserted), rank, state, inserted))
        cost, _, state, inserted = min(ends)
        return state, cost, inserted


class _Conversation:
    """One conversation on its way through the batches."""

    def __init__(self, conv_id, search: _Search):
        self.conv_id, self.search = conv_id, search
        self.situation, self.cost = search.START, 0
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], 0)
        self.rows, self.turn, self.initial = 0, None, None
        # Spark tells its workers which local disks to use.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self.steps = tempfile.SpooledTemporaryFile(BUFFER_BYTES, dir=folder)
        self.texts = tempfile.SpooledTemporaryFile(BUFFER_BYTES, dir=folder)

    def add(self, turn, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.turn:
            self.counts["gaps"] += turn - self.turn - 1 if self.turn is not None else 0
            self.turn = turn
        initial = role[:1]
        if self.rows and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if fault:
            self.counts[fault] += 1
        self.rows, self.initial = self.rows + 1, initial
        self.situation, cost, step = self.search.step(self.situation, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += cost
        self.steps.write(step)
        for part in (role.encode(), text.encode()):
            self.texts.write(len(part).to_bytes(4, "little") + part)

    def edits(self) -> tuple[bytearray, str]:
        """The number of the edits at each turn, and what is inserted at the end."""
        state, cost, inserted = self.search.finish(self.situation)
        self.cost += cost
        chosen = bytearray(self.rows)
        end = self.rows
        while end:
            begin = max(0, end - BUFFER_BYTES // 4)
            self.steps.seek(4 * begin)
            block = self.steps.read(4 * (end - begin))
            for row in range(end - 1, begin - 1, -1):
                step = block[4 * (row - begin) + state]
                chosen[row], state = step >> 4, step & 15
            end = begin
        return chosen, inserted

    def repaired(self) -> tuple:
        chosen, last = self.edits()
        digest, state, lines = hashlib.sha256(), EMPTY, 0

        def put(role: bytes, text: bytes) -> None:
            nonlocal lines
            digest.update((b"\n" if lines else b"") + role + b":" + text)
            lines += 1

        self.texts.seek(0)
        for edits in (*(EDITS[k] for k in chosen), last):
            for edit in edits:
                role, text = b"", b""
                if edit != "I":
                    role, text = (self.texts.read(int.from_bytes(self.texts.read(4), "little")) for _ in range(2))
                if edit in "IR":
                    initial, state = _insertion(state)
                    put(ROLES[initial].encode(), text)
                elif edit == "K":
                    state = NEXT[state][chr(role[0])]
                    put(role, text)
        self.steps.close()
        self.texts.close()
        audit = "".join(EDITS[k] for k in chosen) + last
        return self.conv_id, *self.counts.values(), self.cost, audit, digest.hexdigest()


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    search, current, done = _Search(), None, []
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    for batch in batches:
        for conv_id, numbered, turn, role, text, fault in batch.itertuples(index=False, name=None):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.repaired())
                current = _Conversation(conv_id, search)
            current.add(turn if numbered else None, role, text, fault)
        yield pd.DataFrame(done, columns=columns)
        done = []
    if current is not None:
        yield pd.DataFrame([current.repaired()], columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair, one row per ``conv_id``.

    Reads ``conv_id, turn, role, text`` and ignores other columns. Turns go by number, missing
    numbers first, then by role and text. A null role or text counts as one space, and
    turns without a ``conv_id`` form one conversation. Only turns whose role starts with s, u or a
    can be kept as they are.

    A turn has at most one fault: ``blank`` (nothing but white space), ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no sentence end); these columns count them. ``gaps``
    is how many turn numbers are missing between the first and the last, ``illegal`` how many
    neighbours can't follow each other. Keeping a turn costs 0, another role 2, an inserted
    turn 2 and a deletion 3; blank and duplicate turns must go, truncated ones cost 1 to keep.
    ``audit`` has the initials of the edits (Keep, Rerole, Delete, Insert), in order; of equally
    cheap repairs the one with the smallest audit counts. ``repaired_sha256`` is the hash of the
    repaired turns as lines ``role:text``.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Both windows and the search use the conversations as they are dealt here, without
    # another shuffle.
    dealt = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ended = F.col("text").rlike(r"[.!?][ \t-\r]*\z")
    fault = F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(seen, "duplicate").when(~ended, "truncated").otherwise("")
    ordered = dealt.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    # pandas would turn whole numbers beside nulls into floats.
    plain = ordered.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "fault")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    repaired = plain.mapInPandas(_repair, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
