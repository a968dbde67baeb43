"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from tests.conftest import data_dir
from wellspring.operators import aggregates as agg
from wellspring.sources import tables as T


def _values_by_year(folder):
    table = pq.read_table(f"{data_dir(folder)}/access_levels.parquet", columns=["code", "year", "basic"]).to_pylist()
    values, codes = collections.defaultdict(list), collections.defaultdict(set)
    for r in table:
        if r["basic"] is not None:
            values[r["year"]].append(r["basic"])
            codes[r["year"]].add(r["code"])
    return values, codes


def test_quantiles_within_rank_error(spark):
    values, _ = _values_by_year("sf0.01")
    got = agg.approx_quantiles(T.access_levels(spark, data_dir("sf0.01"))).collect()
    assert {r["year"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["year"]])
        n = len(xs)
        positions = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert positions
        assert min(abs(p - r["q"] * n) for p in positions) <= 0.01 * n + 1


def test_distinct_codes_within_five_percent(spark):
    _, codes = _values_by_year("sf0.01")
    got = {r["year"]: r["n_codes"] for r in agg.approx_distinct_codes(T.access_levels(spark, data_dir("sf0.01"))).collect()}
    assert set(got) == set(codes)
    for year, exact in codes.items():
        assert abs(got[year] - len(exact)) <= 0.05 * len(exact)
