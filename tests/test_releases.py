"""History, publication and release notes of delivered figures, against plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.line_rules import classify
from wellspring.operators import quality
from wellspring.plans import deliveries as D
from wellspring.plans import indicators
from wellspring.schemas import ACCESS_MEASURES, LINES_SCHEMA, SUPPLY_MEASURES

UTC = dt.timezone.utc


def good_lines(folder: str, source: str) -> list[tuple]:
    """(line, values) of the good lines in order of arrival."""
    lines = [(r, *classify(r["line"], r["line_no"], source)) for r in pq.read_table(f"{folder}/{source}_lines.parquet").to_pylist()]
    found = [(r, v) for r, status, v in lines if status == "good"]
    return sorted(found, key=lambda x: (x[0]["received_at"], x[0]["file_name"].encode(), x[0]["line_no"], x[0]["line_id"]))


def access_lines(spark, *deliveries: tuple):
    """Made-up access lines: one file per (day, number, line)."""
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = [(i, f"f{n}", 1, start + dt.timedelta(days=day), line) for i, (day, n, line) in enumerate(deliveries)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_history_of_a_value_that_comes_back(spark):
    lines = access_lines(
        spark, (1, 1, "A,a,2000,50,-,-,-,-"), (2, 2, "A,b,2000,50,-,-,-,-"), (3, 3, "A,a,2000,60,-,-,-,-"),
        (3, 4, "A,a,2000,-,-,-,-,-"), (5, 5, "A,a,2000,50,-,-,-,-"), (5, 5, "A,a,2000,50,-,-,-,-"), (6, 6, "A,a,2000,x,-,-,-,-"),
    )
    history = D.version_history(lines)
    day = [dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=n) for n in range(100)].__getitem__
    expected = [(50, day(1), day(3)), (None, day(3), day(5)), (50, day(5), None)]
    assert_same_rows(history, [("A", 2000, basic, None, None, None, None, a, b) for basic, a, b in expected])
    known = {n: [r["basic"] for r in D.as_known_at(history, day(n)).collect()] for n in (0, 1, 2, 3, 4, 5, 99)}
    assert known == {0: [], 1: [50], 2: [50], 3: [None], 4: [None], 5: [50], 99: [50]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_matches_plain_python(spark, name):
    arrivals = {}
    for r, v in good_lines(data_dir(name), "access"):
        arrivals.setdefault((v[0], v[2]), {})[r["received_at"]] = v[3:]
    expected = []
    for key, received in arrivals.items():
        versions = []
        for at, values in sorted(received.items()):
            if not versions or versions[-1][0] != values:
                versions.append((values, at))
        ends = [at for _, at in versions[1:]] + [None]
        expected += [(*key, *values, at, end) for (values, at), end in zip(versions, ends)]
    assert_same_rows(D.area_year_history(spark, data_dir(name)), expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_published_indicators_match_plain_python(spark, name):
    latest = {s: {(v[0], v[2]): (r["line_id"], v) for r, v in good_lines(data_dir(name), s)} for s in ("access", "supply")}
    expected = []
    for key in latest["access"].keys() | latest["supply"].keys():
        a, s = (latest[x].get(key, (None, None)) for x in ("access", "supply"))
        measures = [*(a[1][3:] if a[1] else [None] * len(ACCESS_MEASURES)), *(s[1][3:] if s[1] else [None] * len(SUPPLY_MEASURES))]
        expected.append((*key, (s[1] or a[1])[1], *measures, a[0], s[0]))
    for _ in range(2):
        assert_same_rows(D.publish_current_indicators(spark, data_dir(name)), expected)
    assert_same_rows(spark.table("wellspring.current_indicators"), expected)
    bad = spark.table("wellspring.indicator_quarantine")
    assert_same_rows(bad, D.malformed_lines(spark, data_dir(name)).select(bad.columns).collect())


def test_a_failed_run_leaves_the_published_table(spark):
    D.ensure_database(spark)
    names = "wellspring.kept_indicators", "wellspring.kept_quarantine"
    good, none = access_lines(spark, (1, 1, "A,a,2000,50,-,-,-,-")), spark.createDataFrame([], LINES_SCHEMA)
    assert D.publish_indicators(good, none, *names).count() == 1
    broken = good.selectExpr("line_id", "file_name", "line_no", "received_at", "CAST(raise_error('disk lost') AS string) AS line")
    with pytest.raises(Exception, match="disk lost"):
        D.publish_indicators(broken, none, *names)
    assert [r["basic"] for r in spark.table(names[0]).collect()] == [50]


def test_tables_that_are_not_views_are_never_replaced(spark):
    D.ensure_database(spark)
    spark.range(3).write.saveAsTable("wellspring.somebodys_table")
    with pytest.raises(ValueError, match="somebodys_table"):
        D.publish(spark.range(1).write, spark, "wellspring.somebodys_table")
    assert spark.table("wellspring.somebodys_table").count() == 3


def test_an_empty_table_can_be_written_by_year(spark):
    D.ensure_database(spark)
    rows = spark.createDataFrame([], "code string, year int, basic int")
    assert D.write_partitioned_by_year(rows, "wellspring.no_levels").collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_release_changes_match_plain_python(spark, name):
    releases = [dt.datetime(y, 1, 1, tzinfo=UTC) for y in (2022, 2023)]
    expected = []
    for source, measures in (("access", ACCESS_MEASURES), ("supply", SUPPLY_MEASURES)):
        old, new = ({(v[0], v[2]): v[3:] for r, v in good_lines(data_dir(name), source) if r["received_at"] < end} for end in releases)
        for key, values in new.items():
            before = old.get(key, [None] * len(measures))
            expected += [(*key, m, b, a) for m, b, a in zip(measures, before, values) if a != b]
    assert expected
    assert_same_rows(D.release_changes_job(spark, data_dir(name)), [(*r[:3], *(None if x is None else float(x) for x in r[3:])) for r in expected])


def test_later_jobs_find_the_verdict_on_the_access_table(spark):
    report = indicators.validate_access_table(spark, data_dir("odd"))
    stored = spark.table("wellspring.access_table_checks")
    assert_same_rows(stored, report.collect())
    with pytest.raises(quality.TableRejected, match="repeated_key"):
        quality.require_valid(stored)
