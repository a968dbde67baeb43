"""Smoothing, trend periods and nearest peers against brute force on small series."""

import itertools
import random

import numpy as np

from wellspring.operators.peers import nearest_peers
from wellspring.operators.series import coverage_breaks, never_falling, steady_coverage, yearly_series


def make_rows(seed: int = 2) -> list[tuple]:
    """Areas with 1 to 11 years; some rows repeat and some contradict each other."""
    rng, rows = random.Random(seed), []
    for area in range(60):
        level, slope = rng.randint(10, 90), rng.choice([-6, 0, 3])
        for year in sorted(rng.sample(range(2000, 2012), rng.randint(1, 11))):
            slope = rng.choice([slope, slope, slope, -6, 0, 9])
            level += slope
            rows.append((f"A{area}", year, level + rng.randint(-1, 1)))
    return rows + rows[:9] + [("A0", rows[0][1], 500), ("N", 2001, None), ("ONE", 2001, 7)]


def agreed(rows) -> dict:
    found = {}
    for code, year, value in rows:
        if value is not None:
            found.setdefault(code, {}).setdefault(year, set()).add(value)
    series = {c: [(y, *v) for y, v in sorted(years.items()) if len(v) == 1] for c, years in found.items()}
    return {c: s for c, s in series.items() if s}


def test_series_hold_each_agreed_value_once_after_one_shuffle(spark):
    rows = [(f"A{area}", year, area % 90 + year % 7) for area in range(400) for year in range(2000, 2006)]
    rows += [(None, 2001, 4), (None, 2001, 4), ("", 2001, 6), ("A0", None, 3), ("A1", None, 3), ("A1", None, 5)]
    rows += [("A2", 2003, None), ("A3", 2000, -1), ("TORN", 2001, 1), ("TORN", 2001, 2), ("EMPTY", 2001, None)]
    series = yearly_series(spark.createDataFrame(rows * 3, "code string, year int, basic int").repartition(7))
    assert series._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1

    values = {}
    for code, year, value in rows:
        if value is not None:
            values.setdefault(code, {}).setdefault(year, set()).add(value)
    found = series.collect()
    assert len(found) == len(values) - 1  # TORN has no agreed value
    for code, years, series_values in found:
        agreed = {y: v for y, (v, *others) in values[code].items() if not others}
        assert years == sorted(agreed, key=lambda y: (y is not None, y)) and series_values == [agreed[y] for y in years]


def test_steady_series_are_the_closest_that_never_fall(spark):
    rows = make_rows()
    found = {(r["code"], r["year"]): (r["basic"], r["steady_basic"]) for r in steady_coverage(spark.createDataFrame(rows, "code string, year int, basic int")).collect()}
    expected = {}
    for code, series in agreed(rows).items():
        values = [v for _, v in series]
        for t, (year, value) in enumerate(series):
            best = max(min(np.mean(values[s : e + 1]) for e in range(t, len(values))) for s in range(t + 1))
            expected[code, year] = value, best
    assert found.keys() == expected.keys()
    for key, (value, best) in expected.items():
        assert found[key][0] == value and abs(found[key][1] - best) < 1e-9


def test_series_do_not_pool_across_areas():
    assert never_falling(np.array([9, 5, 1, 3]), np.array([0, 1, 2, 2])).tolist() == [9, 5, 1, 3]
    assert never_falling(np.array([3, 2, 1]), np.zeros(3)).tolist() == [2, 2, 2]


def plain_periods(series: list[tuple]) -> list[tuple]:
    n = len(series)

    def line(part):
        x, y = np.array(part, float).T
        if len(part) == 1:
            return 0.0, None
        slope, base = np.polyfit(x - x[0], y, 1)
        return float(((y - base - slope * (x - x[0])) ** 2).sum()), float(slope)

    divisions = []
    for k in range(n // 3 + 1):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [*cuts, n]
            parts = [series[a:b] for a, b in zip([0, *cuts], ends)]
            if k == 0 or all(len(p) >= 3 for p in parts):
                lines = [line(p) for p in parts]
                divisions.append((round(sum(e for e, _ in lines) + 50 * len(parts), 5), len(parts), ends, parts, lines))
    _, _, _, parts, lines = min(divisions, key=lambda d: d[:3])
    return [(p[0][0], p[-1][0], len(p), slope) for p, (_, slope) in zip(parts, lines)]


def test_periods_match_all_divisions(spark):
    rows = make_rows(7)
    found = {}
    for r in sorted(coverage_breaks(spark.createDataFrame(rows, "code string, year int, basic int")).collect()):
        found.setdefault(r["code"], []).append(tuple(r)[1:])
    series = agreed(rows)
    assert found.keys() == series.keys() and max(map(len, found.values())) > 1
    for code, periods in found.items():
        expected = plain_periods(series[code])
        assert [p[:3] for p in periods] == [p[:3] for p in expected], code
        for (*_, slope), (*_, other) in zip(periods, expected):
            assert slope == other or abs(slope - other) < 1e-6


def test_nearest_peers_are_the_true_ones(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(0, 100, (300, 4)), rng.normal(50, 2, (300, 4)), np.tile([5.0, 5, 5, 5], (40, 1)), np.tile([8.0, 5, 5, 5], (3, 1))]).astype(float)
    rows = [(f"c{i}", p.tolist()) for i, p in enumerate(points)]
    found = nearest_peers(spark.createDataFrame(rows, "code string, profile array<double>"), box_points=40).collect()
    distances = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    np.fill_diagonal(distances, np.inf)
    peers = {}
    for r in found:
        a, b = int(r["code"][1:]), int(r["peer"][1:])
        assert a != b and abs(r["distance"] - distances[a, b]) < 1e-9
        peers.setdefault(a, {})[b] = r["distance"]
    assert len(found) == 5 * len(rows)
    for a, near in peers.items():
        assert len(near) == 5 and np.allclose(sorted(near.values()), np.sort(distances[a])[:5])


def test_few_areas_have_few_peers(spark):
    schema = "code string, profile array<double>"
    assert nearest_peers(spark.createDataFrame([], schema)).count() == 0
    assert nearest_peers(spark.createDataFrame([("a", [1.0])], schema)).count() == 0
    assert sorted(map(tuple, nearest_peers(spark.createDataFrame([("a", [1.0]), ("b", [3.0])], schema)).collect())) == [("a", "b", 2.0), ("b", "a", 2.0)]
