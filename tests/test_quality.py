"""Data-quality reports on small made-up rows, with results worked out by hand."""

from __future__ import annotations

from wellspring.operators import change, quality

ACCESS = [
    ("A", "Alder", 2000, 10),
    ("A", "Alder", 2000, 10),
    ("A", "Alder", 2000, None),
    ("A", "Alder", 2001, 10),
    ("B", "Birch", 2000, 5),
    ("B", "B\ufffdrch", 2000, 7),
    ("B", "B\ufffdrch", 2000, 7),
    ("C", None, 2000, None),
    ("C", None, 2000, None),
    (None, "Dune", 2000, 1),
    (None, "Dune", 2000, 2),
]
SUPPLY = [
    ("A", "Alder", 2000),
    ("B", "Birch", 2000),
    ("B", "Birch", 2000),
    ("B", None, 2000),
    ("C", "Cedar", 2000),
    ("C", None, 2000),
    (None, "Doon", 2000),
    ("E", "Elm", 2000),
]


def _access(spark):
    return spark.createDataFrame(ACCESS, "code string, country string, year int, basic int")


def _supply(spark):
    return spark.createDataFrame(SUPPLY, "code string, country string, year int")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _shuffles(spark, df):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_repeated_keys_and_their_versions(spark):
    got = quality.duplicate_key_report(_access(spark))
    assert _rows(got) == sorted([("A", 2000, 3, 2), ("B", 2000, 3, 2), ("C", 2000, 2, 1), (None, 2000, 2, 2)], key=str)


def test_revisions_that_disagree(spark):
    got = quality.conflicting_revisions(_access(spark))
    expected = [("A", 2000, [10], True, 10, 10), ("B", 2000, [5, 7], False, 5, 7), (None, 2000, [1, 2], False, 1, 2)]
    assert _rows(got) == sorted(expected, key=str)
    assert _shuffles(spark, got) == 1


def test_names_that_differ_between_tables(spark):
    got = quality.name_mismatch_report(_access(spark), _supply(spark))
    expected = [
        ("B", 2000, "Birch", None),
        ("B", 2000, "B\ufffdrch", "Birch"),
        ("B", 2000, "B\ufffdrch", None),
        ("C", 2000, None, "Cedar"),
    ]
    assert _rows(got) == sorted(expected, key=str)
    assert _shuffles(spark, got) == 1


def test_damaged_names_are_restored_from_a_single_fitting_spelling(spark):
    access = spark.createDataFrame(
        [("A", "\ufffdlder", 2000), ("A", "\ufffdlder", 2001), ("B", "B\ufffdrch", 2000), ("C", "C\ufffd", 2000), ("D", "Dune", 2000)],
        "code string, country string, year int",
    )
    supply = spark.createDataFrame(
        [("A", "Alder", 2000), ("A", "Alder", 2000), ("A", "Alder", 2001), ("B", "Birch", 2000), ("B", "Burch", 2000), ("C", "Cedar", 2000), ("C", None, 2000)],
        "code string, country string, year int",
    )
    assert _rows(change.name_repair(access, supply)) == sorted([("\ufffdlder", "Alder", 1), ("B\ufffdrch", None, 2), ("C\ufffd", None, 0)], key=str)
