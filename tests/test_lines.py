"""Delivered-line rules: Spark's classification against a plain-Python oracle."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.line_rules import classify
from wellspring.schemas import LINES_SCHEMA
from wellspring.sources import lines as L

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)

# Made-up delivered lines for the test, including deliberately broken ones.
ACCESS_CASES = [
    (1, "\ufeffAAA,Alder,2000,20,40,20,20,0.2"),
    (2, "BBB,Birch,2000,15,10,40,35,1.5\r"),
    (3, 'CCC,"Cedar, Upper",2000,100,-,0,0,-0.1'),
    (4, 'DDD,"Dune ""North""",2000,99,-,1,0,0.1'),
    (5, "EEE,Elm,2000,-,-,-,-,-"),
    (6, ""),
    (7, "\r"),
    (8, "FFF,Fir,2000,5.0,1,1,1,1"),
    (9, "GGG,Gum,2000, 7,1,1,1,1"),
    (10, "HHH,Hêtre,2000,n/a,1,1,1,1"),
    (11, "III,Ivy,-,1,1,1,1,1"),
    (12, "JJJ,Juniper,2000,1,1,1,1"),
    (13, "KKK,Kauri,2000,1,1,1,1,1,1"),
    (14, "LLL,Larch,2000,\u22125,1,1,1,1"),
    (15, "MMM,Maple,2000,1,1,1,1,NaN"),
    (16, "NNN,Nut,2000,..,1,1,1,1"),
    (17, "OOO,Oak,2000,,1,1,1,1"),
    (18, 'PPP,"Pine,2000,1,1,1,1,1'),
    (19, 'QQQ,Qu"ince,2000,1,1,1,1,1'),
    (20, "RRR,Rowan,2000,+5,-3,0,0,+.5"),
    (21, "SSS,Spruce,2000,99999999999,1,1,1,1"),
    (22, "\ufeffTTT,Teak,2000,1,1,1,1,1"),
    (23, "UUU,U\ufffdlo,2000,1,1,1,1,5."),
    (24, "VVV,Vine ,2000,1,1,1,1,1\r\r"),
    (25, ",,2000,1,1,1,1,1"),
    (26, "WWW,Willow ,2000,1,1,1,1,1"),
]

SUPPLY_CASES = [
    (1, "\ufeffid,name,yr,a,b,c,d,e,f"),
    (2, "AAA,Alder,2000,1,2,3,4,5,6\r"),
    (3, 'BBB,"Birch, Lower",2000,-,-,-,-,-,-'),
    (4, "CCC,Cedar,2000,1,2,3,4,5"),
    (5, ""),
    (6, "DDD,Dune,2000,1,2,3,4,5,x"),
    (7, "\ufeffEEE,Elm,2000,1,2,3,4,5,6"),
]


def _lines_frame(spark, cases, file_name="landing/x/2020-01/f.csv"):
    rows = [(i, file_name, n, T0, text) for i, (n, text) in enumerate(cases)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("source,cases", [("access", ACCESS_CASES), ("supply", SUPPLY_CASES)])
def test_invented_lines_follow_the_rules(spark, source, cases):
    got = {r["line_id"]: r for r in L.classify_lines(_lines_frame(spark, cases), source).collect()}
    cols = L.typed_columns(source)
    for line_id, (line_no, text) in enumerate(cases):
        status, values = classify(text, line_no, source)
        row = got[line_id]
        assert row["status"] == status, (text, row["status"], status)
        if status == "good":
            assert tuple(row[c] for c in cols) == values
            assert row["reason"] is None
        if status == "bad":
            assert row["reason"]


def test_quoted_names_keep_their_text(spark):
    rows = L.access_rows(_lines_frame(spark, ACCESS_CASES)).collect()
    names = {r["code"]: r["country"] for r in rows}
    assert names["CCC"] == "Cedar, Upper"
    assert names["DDD"] == 'Dune "North"'
    assert names["UUU"] == "U\ufffdlo"
    # Only one carriage return is dropped, so a second one breaks the last field.
    assert "VVV" not in names
    assert names["AAA"] == "Alder"
    assert names["WWW"] == "Willow "
    # A BOM is dropped from line 1 only; elsewhere it stays in the code.
    assert "\ufeffTTT" in names


def test_header_is_skipped_whatever_its_text(spark):
    got = L.classify_supply_lines(_lines_frame(spark, SUPPLY_CASES)).where("line_no = 1").collect()
    assert [r["status"] for r in got] == ["header"]


@pytest.mark.parametrize("source", ["access", "supply"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_lines_match_the_oracle(spark, source, folder):
    path = f"{data_dir(folder)}/{source}_lines.parquet"
    table = pq.read_table(path).to_pylist()
    expected = {r["line_id"]: classify(r["line"], r["line_no"], source) for r in table}
    cols = L.typed_columns(source)
    got = {
        r["line_id"]: (r["status"], tuple(r[c] for c in cols) if r["status"] == "good" else None)
        for r in L.classify_lines(spark.read.parquet(path), source).collect()
    }
    assert got == expected


def test_keep_quotes_splits_on_every_comma(spark):
    rows = {r["code"]: r for r in L.good_rows(L.classify_access_lines(_lines_frame(spark, ACCESS_CASES), keep_quotes=True), "access").collect()}
    # The quoted comma now splits the name, so the line has nine fields.
    assert "CCC" not in rows
    assert rows["DDD"]["country"] == '"Dune ""North"""'
    assert rows["AAA"]["country"] == "Alder"


def test_supply_rows_are_the_good_data_lines(spark):
    rows = L.supply_rows(_lines_frame(spark, SUPPLY_CASES)).collect()
    # A byte-order mark after line 1 is ordinary text and stays in the code.
    assert sorted(r["code"] for r in rows) == ["AAA", "BBB", "\ufeffEEE"]
    assert [r["line_id"] for r in rows if r["code"] == "BBB"] == [2]
