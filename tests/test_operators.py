"""Operators on small invented tables, including row order and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import access_df, supply_df
from wellspring.operators import aggregates as agg
from wellspring.operators import groups, ranking, selection
from wellspring.schemas import ACCESS_SCHEMA


@pytest.fixture(scope="module")
def access(spark):
    return access_df(spark)


@pytest.fixture(scope="module")
def supply(spark):
    return supply_df(spark)


def test_row_count_includes_rows_without_measures(access, supply):
    assert agg.row_count(access).first()["n_rows"] == 16
    assert agg.row_count(supply).first()["n_rows"] == 8


def test_distinct_years_are_sorted(access):
    assert [r["year"] for r in agg.distinct_years(access).collect()] == [1995, 1996]


def test_coverage_by_year(access):
    got = {r["year"]: (r["n_restricted"], r["n_full"]) for r in agg.coverage_by_year(access).collect()}
    assert got == {1995: (4, 3), 1996: (3, 4)}


def test_counts_for_a_year_without_rows_are_zero(access):
    assert agg.count_full(access, 1990).first()["n_full"] == 0
    assert agg.count_restricted(access, 1990).first()["n_restricted"] == 0


def test_level_index_orders_levels_and_names(access):
    got = [(r["level"], r["countries"]) for r in agg.level_index(access, 1995).collect()]
    assert got == [
        (15, ["Alder", "Birch"]),
        (60, ["Hêtre"]),
        (99, ["Dune- North"]),
        (100, ["Cedar", "Elm", "Gum"]),
    ]


def test_level_index_keeps_one_entry_per_row(spark, access):
    doubled = access.unionAll(access.where("code = 'GGG'"))
    got = {r["level"]: r["countries"] for r in agg.level_index(doubled, 1995).collect()}
    assert got[100] == ["Cedar", "Elm", "Gum", "Gum"]


def test_surface_ranking_returns_every_row(access):
    got = [(r["surface"], r["country"]) for r in ranking.surface_ranking(access, 1995).collect()]
    assert got == [(0, "Cedar"), (0, "Dune- North"), (0, "Elm"), (0, "Gum"), (5, "Hêtre"), (10, "Alder"), (35, "Birch")]


def test_premises_ranking_and_first_rows(supply):
    got = [(r[0], r[1]) for r in ranking.premises_ranking(supply, 1995).collect()]
    assert got == [(3, "Alder"), (3, "Birch"), (100, "Cedar"), (100, "Dune- North"), (100, "Gum")]
    top = selection.first_rows(ranking.premises_ranking(supply, 1995), 1, "access_on_premises", "country").collect()
    assert (top[0][0], top[0][1]) == (3, "Alder")


def test_level_histogram_orders_by_level_not_count(supply):
    got = [(r[0], r[1]) for r in agg.level_histogram(supply, 1995).collect()]
    assert got == [(100, 3), (3, 2)]


def test_histogram_of_unfiltered_input_has_a_null_group_last(supply):
    got = [(r[0], r[1]) for r in agg.level_histogram_counts(supply.where("year = 1995")).collect()]
    assert got[-1] == (None, 2)


def test_supplies_typed_turns_missing_into_zero(supply):
    rows = {r["country"]: r for r in selection.supplies_typed(supply).collect()}
    assert len(selection.supplies_typed(supply).collect()) == 8
    elm = rows["Elm"]
    assert (elm[2], elm[3], elm[4], elm[5], elm[6]) == (0, 0, 0, 90, 0)
    kept = {r["country"]: r for r in selection.supplies_typed(supply, fill=None).collect()}
    assert kept["Elm"]["access_on_premises"] is None


def test_distribution_sql_uses_a_view(spark, supply):
    got = [(r[0], r[1]) for r in selection.distribution_sql(spark, supply, "my_view").collect()]
    assert got == [("Alder", 1995), ("Alder", 1996), ("Birch", 1995), ("Cedar", 1995), ("Dune- North", 1995)]
    assert spark.catalog.tableExists("my_view")


def test_lowest_and_highest_groups(access):
    low = groups.lowest_group(access, 1995).collect()
    assert [(r[0], r[1], r[2]) for r in low] == [(15, 2, ["Alder", "Birch"])]
    high = groups.highest_group(access, 1996).collect()
    assert [(r[0], r[1], r[2]) for r in high] == [(100, 4, ["Dune- North", "Fir", "Gum", "Hêtre"])]


def test_groups_of_a_year_without_values_are_empty(access):
    assert groups.lowest_group(access, 1990).collect() == []


def test_first_two_years_needs_two_years(spark, access):
    row = groups.first_two_years(access).first()
    assert (row["base_year"], row["comparison_year"]) == (1995, 1996)
    assert groups.first_two_years(access.where("year = 1995")).collect() == []


def test_movement_report_counts_leavers(access):
    got = sorted((r["extreme"], r["country"]) for r in groups.movement_report(access).collect())
    assert got == [("highest", "Cedar"), ("highest", "Elm"), ("lowest", "Birch")]


def test_movement_is_empty_when_the_comparison_year_is_unobserved(spark, access):
    blanked = access.withColumn("basic", F.when(F.col("year") == 1996, None).otherwise(F.col("basic")))
    assert groups.movement_report(blanked).collect() == []


def test_group_difference_and_entrants(access):
    left = sorted(r[0] for r in groups.group_difference(access, 1995, 1996).collect())
    entered = sorted(r[0] for r in groups.group_entrants(access, 1995, 1996).collect())
    assert left == ["Cedar", "Elm"]
    assert entered == ["Dune- North", "Fir", "Hêtre"]


def test_movement_between_years_has_both_directions(access):
    got = sorted(tuple(r) for r in groups.movement_between_years(access, 1995, 1996).collect())
    assert ("highest", "entered", "Fir") in got
    assert ("lowest", "left", "Birch") in got
    assert ("lowest", "entered", "Alder") not in got


def test_extremes_keep_null_names_in_counts(spark):
    rows = [("A", None, 2000, 5, None, None, None, None), ("B", "Bee", 2000, 5, None, None, None, None), ("C", "Cee", 2000, 9, None, None, None, None)]
    df = spark.createDataFrame(rows, ACCESS_SCHEMA)
    got = {r["extreme"]: (r["level"], r["n_countries"], r["countries"]) for r in groups.extremes(df).collect()}
    assert got == {"lowest": (5, 2, ["Bee"]), "highest": (9, 1, ["Cee"])}


def test_results_do_not_depend_on_partitioning(access):
    a = sorted(map(tuple, groups.extremes(access).collect()))
    b = sorted(map(tuple, groups.extremes(access.repartition(7)).collect()))
    assert a == b


def test_histogram_counts_sum_to_observed_rows(supply):
    total = sum(r["count"] for r in agg.level_histogram(supply, 1995).collect())
    assert total == supply.where("year = 1995 AND access_on_premises IS NOT NULL").count()


def test_table_gate_rejects_a_table_with_violations(spark, access):
    from wellspring.operators import quality

    doubled = access.unionAll(access.limit(1))
    report = quality.validate_access_table(doubled, ["basic", "limited", "unimproved", "surface"])
    rules = {r["rule"]: (r["n_violations"], r["passed"]) for r in report.collect()}
    assert rules["repeated_key"] == (1, False)
    assert rules["null_code"] == (0, True)
    with pytest.raises(quality.TableRejected):
        quality.require_valid(report)
    clean = quality.validate_access_table(access, ["basic", "limited", "unimproved", "surface"])
    assert quality.require_valid(clean) is clean


def test_extremes_report_needs_two_years(access):
    assert groups.extremes_report(access.where("year = 1996")).collect() == []
    got = groups.extremes_report(access).collect()
    assert {(r["year"], r["extreme"]) for r in got} == {(1995, "lowest"), (1995, "highest"), (1996, "lowest"), (1996, "highest")}


def test_coverage_of_all_measures_adds_up(spark, access, supply):
    tables = {"access_levels": (access, ["basic", "surface"]), "supply_levels": (supply, ["piped"])}
    for r in agg.coverage_all_measures(tables).collect():
        df = access if r["source"] == "access_levels" else supply
        assert r["n_below"] + r["n_full"] + r["n_above"] + r["n_missing"] == df.where(f"year = {r['year']}").count()


def test_as_list_false_keeps_groups_long(access):
    long = groups.extremes(access, as_list=False).where("year = 1995 AND extreme = 'highest'").collect()
    assert sorted((r["country"], r["n"]) for r in long) == [("Cedar", 1), ("Elm", 1), ("Gum", 1)]
    idx = agg.level_index(access, 1995, as_list=False).where("level = 15").collect()
    assert sorted(r["country"] for r in idx) == ["Alder", "Birch"]


def test_full_means_exactly_the_threshold(spark):
    # Made-up rows: one above 100, one missing, repeats of one area.
    rows = [
        ("A", "Ash", 2000, 101, None, None, None, None),
        ("B", "Box", 2000, 100, None, None, None, None),
        ("B", "Box", 2000, 100, None, None, None, None),
        ("C", "Cork", 2000, 99, None, None, None, None),
        ("D", "Date", 2000, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ACCESS_SCHEMA)
    got = agg.coverage_by_year(df).first()
    assert (got["n_restricted"], got["n_full"]) == (1, 2)
    high = groups.highest_group(df, 2000).first()
    assert (high["level"], high["n_countries"], high["countries"]) == (101, 1, ["Ash"])


def test_level_index_lists_sum_to_observed_rows(access):
    for year in (1995, 1996):
        sizes = sum(len(r["countries"]) for r in agg.level_index(access, year).collect())
        named = access.where(f"year = {year} AND basic IS NOT NULL AND country IS NOT NULL").count()
        assert sizes == named


def test_movement_does_not_depend_on_partitioning(access):
    a = sorted(map(tuple, groups.movement_between_years(access, 1995, 1996).collect()))
    b = sorted(map(tuple, groups.movement_between_years(access.repartition(7), 1995, 1996).collect()))
    assert a == b
