"""Random delivered lines: Spark's classification agrees with the plain-Python rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.line_rules import classify
from wellspring.schemas import LINES_SCHEMA
from wellspring.sources import lines as L

# Made-up field pieces, including deliberately broken tokens.
TOKENS = ["-", "0", "7", "-5", "+5", "100", "101", " 7", "5.0", ".5", "5.", "x", "n/a", "NaN", "..",
          "\u22125", "", "99999999999", "2015", "Alder", "Ash, Upper", 'Dune "North"', "U\ufffdlo", "Elm "]


def _field(draw_token: str, quote: bool) -> str:
    if quote:
        return '"' + draw_token.replace('"', '""') + '"'
    return draw_token


NUMBERS = ["-", "0", "7", "-5", "+5", "100", "101", "2015", "0.25", "-1.5"]


@st.composite
def lines(draw):
    if draw(st.booleans()):
        # Near-valid lines: text, text, then numbers, with the usual field counts.
        n = draw(st.sampled_from([8, 9, 7, 10]))
        fields = [draw(st.sampled_from(TOKENS)), draw(st.sampled_from(TOKENS))] + [
            draw(st.sampled_from(NUMBERS)) for _ in range(n - 2)
        ]
        fields = [_field(f, draw(st.integers(0, 5)) == 0) for f in fields]
    else:
        n = draw(st.integers(min_value=0, max_value=11))
        fields = [_field(draw(st.sampled_from(TOKENS)), draw(st.booleans()) and draw(st.booleans())) for _ in range(n)]
    text = ",".join(fields)
    if draw(st.integers(0, 9)) == 0:
        cut = draw(st.integers(0, len(text)))
        text = text[:cut] + draw(st.sampled_from(['"', ",", "\r", "\ufeff"])) + text[cut:]
    if draw(st.booleans()):
        text += "\r"
    if draw(st.integers(0, 4)) == 0:
        text = "\ufeff" + text
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(lines(), st.integers(1, 3)), min_size=150, max_size=150))
def test_random_lines_agree_with_the_rules(spark, cases):
    rows = [(i, "f.csv", n, dt.datetime(2020, 1, 1), text) for i, (text, n) in enumerate(cases)]
    frame = spark.createDataFrame(rows, LINES_SCHEMA)
    for source in ("access", "supply"):
        cols = L.typed_columns(source)
        got = {
            r["line_id"]: (r["status"], tuple(r[c] for c in cols) if r["status"] == "good" else None)
            for r in L.classify_lines(frame, source).collect()
        }
        expected = {i: classify(text, n, source) for i, (text, n) in enumerate(cases)}
        assert got == expected
    statuses = [classify(text, n, "access")[0] for text, n in cases]
    assert "bad" in statuses
