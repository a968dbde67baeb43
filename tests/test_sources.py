"""CSV file readers and text decoding."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ACCESS_CSV, ACCESS_ROWS, SUPPLY_CSV, SUPPLY_ROWS
from wellspring.plans.deliveries import read_csv_lines
from wellspring.schemas import ACCESS_SCHEMA
from wellspring.sources import tables as T


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_access_csv_round_trip(spark, scratch):
    path = _write(scratch, "access.csv", ACCESS_CSV)
    got = [tuple(r) for r in T.read_access_csv_files(spark, path).collect()]
    assert sorted(got, key=str) == sorted(ACCESS_ROWS, key=str)


def test_supply_csv_binds_by_position(spark, scratch):
    a = _write(scratch, "s1.csv", SUPPLY_CSV)
    b = _write(scratch, "s2.csv", "x,y,z,1,2,3,4,5,6\n" + SUPPLY_CSV.splitlines()[1] + "\n")
    got = T.read_supplies_csv_files(spark, [a, b]).collect()
    assert len(got) == len(SUPPLY_ROWS) + 1
    assert got[0].asDict().keys() == {
        "code", "country", "year", "safely_managed", "access_on_premises",
        "available_when_needed", "free_from_contamination", "piped", "nonpiped",
    }


def test_keep_quotes_keeps_quote_characters(spark, scratch):
    path = _write(scratch, "a.csv", 'DDD,"Dune",1995,99,-,1,0,0.1\n')
    plain = T.read_access_csv_files(spark, path).first()["country"]
    kept = T.read_access_csv_files(spark, path, keep_quotes=True).first()["country"]
    assert plain == "Dune"
    assert kept == '"Dune"'


def test_strict_read_fails_on_malformed_or_null_keys(spark, scratch):
    # Made-up broken files for the test.
    bad_number = _write(scratch, "bad.csv", "AAA,Alder,2000,x,1,1,1,1\n")
    null_year = _write(scratch, "null.csv", "AAA,Alder,-,1,1,1,1,1\n")
    assert T.read_access_csv_files(spark, bad_number).collect() == []
    with pytest.raises(Exception):
        T.read_access_csv_files(spark, bad_number, validate=True)
    with pytest.raises(T.InvalidTable):
        T.read_access_csv_files(spark, null_year, validate=True)
    good = _write(scratch, "good.csv", ACCESS_CSV)
    assert T.read_access_csv_files(spark, good, validate=True).count() == 16


# Made-up lines for the test: of the eight with text, the first, fifth and last are good.
MIXED_LINES = [
    'AAA,"Alder, North",2000,{m}',
    "BBB,Birch,2000,,{m}",
    "CCC,Cedar,-,{m}",
    'DDD,"Dune,2000,{m}',
    "-,-,2001,{m}",
    "",
    "EEE,Elm,2000,{m},7",
    "FFF,Fir,2000,{m}\u0001",
    'GGG,"G ""um""",2002,{m}',
]


@pytest.mark.parametrize("source", ["access", "supply"])
def test_files_and_delivered_lines_are_read_alike(spark, scratch, source):
    measures = "1,-,3,4,5" if source == "access" else "1,-,3,4,5,6"
    lines = ["\ufeffZZZ,Zelkova,1999," + measures, *[x.format(m=measures) for x in MIXED_LINES]]
    path = _write(scratch, "mixed.csv", "\r\n".join(lines) + "\r\n")
    read = T.read_access_csv_files if source == "access" else T.read_supplies_csv_files
    table = spark.createDataFrame(
        [(i, "mixed.csv", i, None, x) for i, x in enumerate(lines, 1)],
        "line_id long, file_name string, line_no int, received_at timestamp, line string",
    )
    got = read(spark, path)
    names = [r["country"] for r in got.select("country").collect()]
    assert sorted(names) == sorted(["Alder, North", "-", 'G "um"'] + ["Zelkova"] * (source == "access"))
    assert got.count() == len(names)
    assert sorted(got.collect(), key=str) == sorted(read_csv_lines(table, source).collect(), key=str)


def test_decode_missing_turns_dash_into_null(spark):
    df = spark.createDataFrame([("A", "-", "-"), ("B", "7", "-0.1"), ("C", "-5", "2.5")], "code string, n string, x string")
    got = {r["code"]: (r["n"], r["x"]) for r in T.decode_missing(df, ["n"], ["x"]).collect()}
    assert got == {"A": (None, None), "B": (7, -0.1), "C": (-5, 2.5)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_missing_rejects_other_text(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("A", "x")], "code string, n string")
        with pytest.raises(Exception, match="not int"):
            T.decode_missing(df, ["n"], []).collect()
        ok = spark.createDataFrame([("A", "-"), ("B", "12")], "code string, n string")
        assert [r["n"] for r in T.decode_missing(ok, ["n"], []).orderBy("code").collect()] == [None, 12]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_year_filter_reaches_the_scan(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.createDataFrame(ACCESS_ROWS, ACCESS_SCHEMA).write.parquet(path)
    df = spark.read.parquet(path).where(F.col("year") == 1995).select("basic")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,1995)]" in plan
    assert "ReadSchema: struct<year:int,basic:int>" in plan


def test_register_views_exposes_tables_to_sql(spark):
    from tests.conftest import data_dir

    names = T.register_views(spark, data_dir("sf0.001"), prefix="w_")
    assert names == ["w_access_levels", "w_supply_levels", "w_access_lines", "w_supply_lines"]
    n = spark.sql("SELECT count(*) AS n FROM w_access_levels WHERE year = 2015").first()["n"]
    assert n == T.access_levels(spark, data_dir("sf0.001")).where("year = 2015").count()
