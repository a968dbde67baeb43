"""Random small tables: tie groups and movement agree with plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wellspring.operators import aggregates as agg
from wellspring.operators import groups
from wellspring.schemas import ACCESS_SCHEMA

# Made-up names, including a missing one, case and space variants.
NAMES = [None, "Ash", "ash", "Ash ", "Birch", "Hêtre", "Zelkova"]
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D"]),
        st.sampled_from(NAMES),
        st.sampled_from([2000, 2001, 2002]),
        st.sampled_from([None, 0, 5, 50, 100, 101]),
    ),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    return spark.createDataFrame([(c, n, y, b, None, None, None, None) for c, n, y, b in rows], ACCESS_SCHEMA)


def _extremes(rows):
    out = set()
    for year in {r[2] for r in rows}:
        vals = [(b, n) for _, n, y, b in rows if y == year and b is not None]
        if not vals:
            continue
        for extreme, level in (("lowest", min(v for v, _ in vals)), ("highest", max(v for v, _ in vals))):
            at = [n for v, n in vals if v == level]
            out.add((year, extreme, level, len(at), tuple(sorted(n for n in at if n is not None))))
    return out


def _movement(rows):
    years = sorted({r[2] for r in rows})[:2]
    if len(years) < 2:
        return set()
    groups_by_year = {}
    for year in years:
        vals = [(b, n) for _, n, y, b in rows if y == year and b is not None]
        if not vals:
            return set()
        lo, hi = min(v for v, _ in vals), max(v for v, _ in vals)
        groups_by_year[year] = {
            "lowest": {n for v, n in vals if v == lo and n is not None},
            "highest": {n for v, n in vals if v == hi and n is not None},
        }
    b, c = years
    return {(e, n) for e in ("lowest", "highest") for n in groups_by_year[b][e] - groups_by_year[c][e]}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows_strategy)
def test_groups_agree_with_plain_python(spark, rows):
    df = _frame(spark, rows)
    got = {(r[0], r[1], r[2], r[3], tuple(r[4])) for r in groups.extremes(df).collect()}
    assert got == _extremes(rows)
    assert {tuple(r) for r in groups.movement_report(df).collect()} == _movement(rows)
    index = {r["level"]: r["countries"] for r in agg.level_index(df, 2001).collect()}
    expected = {}
    for _, n, y, b in rows:
        if y == 2001 and b is not None:
            expected.setdefault(b, [])
            if n is not None:
                expected[b].append(n)
    assert index == {k: sorted(v) for k, v in expected.items()}
