"""Batch jobs over delivered line tables, against plain-Python results."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.line_rules import classify
from wellspring.plans import deliveries as D
from wellspring.schemas import LINES_SCHEMA
from wellspring.sources import tables as T


def _classified(folder, source):
    table = pq.read_table(f"{data_dir(folder)}/{source}_lines.parquet").to_pylist()
    return [(r, *classify(r["line"], r["line_no"], source)) for r in table]


def test_ingest_writes_typed_table_and_quarantine(spark, scratch):
    out = os.path.join(scratch, "ingest")
    result = D.ingest_lines(spark, T.access_lines(spark, data_dir("sf0.01")), "access", out)
    expected = _classified("sf0.01", "access")
    counts = collections.Counter(st for _, st, _ in expected)
    assert result.counts == dict(counts)
    assert_same_rows(result.typed(spark), [(r["line_id"], *v) for r, st, v in expected if st == "good"])
    bad = result.quarantine(spark).select("line_id", "file_name", "line_no")
    assert_same_rows(bad, [(r["line_id"], r["file_name"], r["line_no"]) for r, st, _ in expected if st == "bad"])


def test_strict_read_fails_on_a_bad_line(spark):
    lines = T.access_lines(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="bad line"):
        D.read_csv_lines(lines, "access", validate=True).collect()


def test_strict_read_passes_clean_files(spark):
    rows = [(1, "f.csv", 1, dt.datetime(2020, 1, 1), "AAA,Alder,2000,1,2,3,4,0.5")]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    assert D.read_csv_lines(lines, "access", validate=True).count() == 1


def test_latest_values_pick_the_last_delivery(spark):
    folder = "sf0.01"
    best = {}
    for r, st, v in _classified(folder, "access"):
        if st != "good":
            continue
        key = (v[0], v[2])
        order = (r["received_at"], r["file_name"], r["line_no"])
        if key not in best or order > best[key][0]:
            best[key] = (order, (v[0], v[2], *v[3:], r["line_id"]))
    got = D.latest_values(T.access_lines(spark, data_dir(folder)), "access")
    assert_same_rows(got, [row for _, row in best.values()])


def test_delivery_audit_counts(spark):
    folder = "sf0.001"
    files = {}
    for source in ("access", "supply"):
        for r, st, v in _classified(folder, source):
            e = files.setdefault((source, r["file_name"]), [r["received_at"], 0, 0, 0, []])
            e[1] += 1
            e[2] += st == "good"
            e[3] += st == "bad"
            if st == "good":
                e[4].append(v[2])
    expected = [
        (s, f, e[0], e[1], e[2], e[3], min(e[4]) if e[4] else None, max(e[4]) if e[4] else None)
        for (s, f), e in files.items()
    ]
    got = D.delivery_audit(T.access_lines(spark, data_dir(folder)), T.supply_lines(spark, data_dir(folder)))
    assert_same_rows(got, expected)


def test_late_arrivals(spark):
    folder = "sf0.01"
    good = [(r, v) for r, st, v in _classified(folder, "access") if st == "good"]
    newest = collections.defaultdict(lambda: None)
    for r, v in good:
        t = r["received_at"]
        newest[t] = v[2] if newest[t] is None else max(newest[t], v[2])
    before, running = {}, None
    for t in sorted(newest):
        before[t] = running
        running = newest[t] if running is None else max(running, newest[t])
    expected = [
        (r["line_id"], r["file_name"], r["received_at"], v[2], before[r["received_at"]])
        for r, v in good
        if before[r["received_at"]] is not None and v[2] <= before[r["received_at"]] - 5
    ]
    got = D.late_arrivals(T.access_lines(spark, data_dir(folder)))
    assert_same_rows(got, expected)


def test_write_partitioned_by_year_replaces_the_table(spark):
    db = D.ensure_database(spark)
    table = f"`{db}`.levels_test"
    df = T.access_levels(spark, data_dir("sf0.001"))
    D.write_partitioned_by_year(df, table)
    D.write_partitioned_by_year(df, table)
    assert spark.table(table).count() == df.count()
    one_year = spark.table(table).where("year = 2015")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2015" in plan
