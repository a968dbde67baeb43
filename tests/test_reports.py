"""The end-to-end report programs write every section and return their result."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.line_rules import classify
from wellspring.plans import reports


def _good(folder, source):
    table = pq.read_table(f"{data_dir(folder)}/{source}_lines.parquet").to_pylist()
    out = []
    for r in table:
        status, values = classify(r["line"], r["line_no"], source)
        if status == "good":
            out.append(values)
    return out


def _movement(rows):
    years = sorted({r[2] for r in rows})[:2]
    if len(years) < 2:
        return []
    groups = {}
    for y in years:
        vals = [(r[3], r[1]) for r in rows if r[2] == y and r[3] is not None]
        if not vals:
            return []
        lo, hi = min(v for v, _ in vals), max(v for v, _ in vals)
        groups[y] = {"lowest": {c for v, c in vals if v == lo}, "highest": {c for v, c in vals if v == hi}}
    out = []
    for extreme in ("lowest", "highest"):
        for name in groups[years[0]][extreme] - groups[years[1]][extreme]:
            if name is not None:
                out.append((extreme, name))
    return out


def test_access_report_returns_leavers(spark):
    rows = _good("sf0.01", "access")
    assert_same_rows(reports.access_report(spark, data_dir("sf0.01")), _movement(rows))


def test_supplies_report_returns_the_histogram(spark):
    rows = _good("sf0.01", "supply")
    counts = collections.Counter(r[4] for r in rows if r[2] == 2000 and r[4] is not None)
    got = reports.supplies_report(spark, data_dir("sf0.01"))
    assert_same_rows(got, list(counts.items()))
    levels = [r[0] for r in got.collect()]
    assert levels == sorted(levels, reverse=True)


def test_report_sections(spark):
    from wellspring.sources.lines import access_rows
    from wellspring.sources.tables import access_lines

    report = reports.AccessReport(access_rows(access_lines(spark, data_dir("sf0.001"))).drop("line_id"))
    assert set(report.sections()) == {"row_count", "years", "coverage", "extremes", "movement"}
    summary = report.summary()
    assert summary["years"] == sorted(summary["years"])
    assert summary["rows"] == sum(1 for _ in _good("sf0.001", "access"))


def test_supplies_report_exposes_views(spark):
    reports.supplies_report(spark, data_dir("sf0.001"))
    typed = spark.table("supplies_typed")
    assert typed.columns == ["country", "year", "access_on_premises", "available_when_needed",
                             "free_from_contamination", "piped", "nonpiped"]
    assert spark.table("supplies_distribution").columns == ["country", "year", "piped", "nonpiped"]
