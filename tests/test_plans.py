"""Physical plans stay in the JVM, push filters into scans and avoid cross joins."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from wellspring.plans import indicators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [n for n in dir(indicators) if not n.startswith("_") and callable(getattr(indicators, n)) and n not in {"DataFrame", "SparkSession", "F"}],
)
def test_no_python_evaluation_or_cross_join(spark, name):
    fn = getattr(indicators, name)
    if getattr(fn, "__module__", "") != indicators.__name__:
        return
    plan = _plan(fn(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_year_filter_reaches_the_parquet_scan(spark):
    plan = _plan(indicators.count_full(spark, data_dir("sf0.001")))
    assert "EqualTo(year,2015)" in plan
    assert "ReadSchema: struct<year:int,basic:int>" in plan


@pytest.mark.parametrize("name", ["rank_within_year", "lowest_k_areas", "movement_report", "movement_between_years", "movement_consecutive_years"])
def test_rows_meet_small_lookups_by_broadcast(spark, name):
    plan = _plan(getattr(indicators, name)(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_late_arrivals_never_shuffle_lines_for_the_join(spark):
    from wellspring.plans import deliveries

    plan = _plan(deliveries.late_arrivals_job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_tie_groups_are_built_without_joining_rows(spark):
    plan = _plan(indicators.extremes_by_year(spark, data_dir("sf0.001")))
    assert "Join" not in plan
