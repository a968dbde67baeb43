"""Ready-to-run jobs over a folder of indicator tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns a lazy DataFrame.  Parameters (years, measures,
thresholds) are the standard ones of the water-service reports: the base
year 2000, the comparison year 2015 and full coverage at 100 %.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import aggregates as agg
from wellspring.operators import areas, change, groups, peers, quality, ranking, selection, series
from wellspring.plans.deliveries import ensure_database, publish
from wellspring.schemas import ACCESS_MEASURES, ACCESS_SHARES, SUPPLY_MEASURES
from wellspring.sources.tables import access_levels, supply_levels

log = logging.getLogger(__name__)

BASE_YEAR = 2000
COMPARISON_YEAR = 2015
FULL = 100


def observed_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic coverage, country and year of every 2015 row where basic is reported."""
    return selection.observed_in_year(access_levels(spark, tables_dir), "basic", COMPARISON_YEAR)


def supplies_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supply table as zero-filled typed rows: country, year and five measures."""
    return selection.supplies_typed(supply_levels(spark, tables_dir))


def distribution_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piped and non-piped shares wherever both are reported, through SQL over a view."""
    return selection.distribution_sql(spark, supply_levels(spark, tables_dir), "water_supplies")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of access rows, including rows without any measure."""
    return agg.row_count(access_levels(spark, tables_dir))


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years present in the access table, ascending."""
    return agg.distinct_years(access_levels(spark, tables_dir))


def first_two_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base and comparison years: the two earliest years present."""
    return groups.first_two_years(access_levels(spark, tables_dir))


def count_restricted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access rows of 2015 with basic coverage below 100 %."""
    return agg.count_restricted(access_levels(spark, tables_dir), COMPARISON_YEAR)


def count_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access rows of 2015 with basic coverage of exactly 100 %."""
    return agg.count_full(access_levels(spark, tables_dir), COMPARISON_YEAR)


def coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, access rows with restricted and with full basic coverage."""
    return agg.coverage_by_year(access_levels(spark, tables_dir))


def coverage_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year, area rows with restricted and with full basic coverage."""
    return agg.coverage_by_country_year(access_levels(spark, tables_dir))


def coverage_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year, the share of observed area rows at full basic coverage."""
    return agg.coverage_share(access_levels(spark, tables_dir))


def level_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basic level observed in 2015 with the sorted names of the countries at it."""
    return agg.level_index(access_levels(spark, tables_dir), COMPARISON_YEAR)


def level_index_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and basic level: rows, distinct countries and their sorted names."""
    return agg.level_index_all_years(access_levels(spark, tables_dir))


def level_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply rows of 2000 per on-premises level, highest level first."""
    return agg.level_histogram(supply_levels(spark, tables_dir), BASE_YEAR)


def level_histogram_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, supply rows per on-premises level."""
    return agg.level_histogram_by_year(supply_levels(spark, tables_dir))


def _both_tables(spark: SparkSession, tables_dir: str, access_measures: list[str], supply_measures: list[str]):
    return {
        "access_levels": (access_levels(spark, tables_dir), access_measures),
        "supply_levels": (supply_levels(spark, tables_dir), supply_measures),
    }


def coverage_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, measure and year: rows below, at and above 100 % and missing."""
    return agg.coverage_all_measures(_both_tables(spark, tables_dir, ACCESS_SHARES, SUPPLY_MEASURES))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, column and year: rows, missing values and rows with no measure."""
    return agg.missing_value_profile(_both_tables(spark, tables_dir, ACCESS_MEASURES, SUPPLY_MEASURES))


def country_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year: rows, reported values, min, max, mean and median basic."""
    return agg.country_year_stats(access_levels(spark, tables_dir))


def approx_basic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, approximate 10/25/50/75/90 % quantiles of basic coverage."""
    return agg.approx_quantiles(access_levels(spark, tables_dir))


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, an approximate count of areas that reported basic coverage."""
    return agg.approx_distinct_codes(access_levels(spark, tables_dir))


def surface_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2015 surface-water level with its country, smallest first."""
    return ranking.surface_ranking(access_levels(spark, tables_dir), COMPARISON_YEAR)


def premises_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2000 on-premises level with country and year, by level then country."""
    return ranking.premises_ranking(supply_levels(spark, tables_dir), BASE_YEAR)


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the year-2000 on-premises ranking."""
    ranked = ranking.premises_ranking(supply_levels(spark, tables_dir), BASE_YEAR)
    return ranked.limit(20)


def rank_within_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported access row with its dense rank of basic coverage within its year."""
    return ranking.rank_within_year(access_levels(spark, tables_dir))


def lowest_k_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the ten area rows with the lowest basic coverage, ties with the tenth kept."""
    return ranking.lowest_k(access_levels(spark, tables_dir), k=10)


def lowest_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest basic level of 2015 with the size and names of its tied group."""
    return groups.lowest_group(access_levels(spark, tables_dir), COMPARISON_YEAR)


def highest_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest basic level of 2015 with the size and names of its tied group."""
    return groups.highest_group(access_levels(spark, tables_dir), COMPARISON_YEAR)


def extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the lowest and highest basic levels with group sizes and names."""
    return groups.extremes(access_levels(spark, tables_dir))


def extremes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest and highest basic groups of the base and comparison years."""
    return groups.extremes_report(access_levels(spark, tables_dir))


def movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that left the lowest and the highest basic group between the two first years."""
    return groups.movement_report(access_levels(spark, tables_dir))


def movement_between_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers and entrants of the lowest and highest basic groups between 2000 and 2015."""
    return groups.movement_between_years(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR)


def movement_consecutive_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year and the next, the names that left the lowest and highest groups."""
    return groups.movement_consecutive_years(access_levels(spark, tables_dir))


def group_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names at full basic coverage in 2000 and not in 2015."""
    return groups.group_difference(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR, FULL)


def group_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names at full basic coverage in 2015 and not in 2000."""
    return groups.group_entrants(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR, FULL)


def area_level_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area reported in 2000 and 2015, both basic levels and their change."""
    return change.area_level_change(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR)


def supply_level_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, safely managed water in the base and comparison years and its change."""
    return change.area_level_change(supply_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR, "safely_managed")


def country_basic_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country reported in 2000 and 2015, mean basic coverage in each year and the change."""
    return change.group_mean_change(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR)


def reached_full_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas below full basic coverage in 2000 and at full coverage in 2015."""
    return change.reached_full_coverage(access_levels(spark, tables_dir), BASE_YEAR, COMPARISON_YEAR, FULL)


def first_full_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area ever at full basic coverage, the first such year and how many."""
    return change.first_full_year(access_levels(spark, tables_dir), FULL)


def basic_trend_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the least-squares yearly trend of basic coverage and the stated rate."""
    return change.trend_per_area(access_levels(spark, tables_dir))


def name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access names damaged to U+FFFD, restored from the supply table's spelling."""
    return change.name_repair(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def safe_water_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, basic and safely managed water in the latest year with both, and the gap."""
    return areas.safe_water_gap(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def national_vs_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's national basic coverage against that of its areas, per year."""
    return areas.national_vs_areas(access_levels(spark, tables_dir))


def fill_missing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's complete yearly series of basic coverage, gaps estimated."""
    return areas.fill_missing_years(access_levels(spark, tables_dir))


def full_coverage_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each area reaches full basic coverage at its stated yearly change."""
    return areas.full_coverage_outlook(access_levels(spark, tables_dir))


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean name per country code, from both tables."""
    return areas.country_lookup(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def coverage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly basic coverage of every region, every country and all areas together."""
    return areas.coverage_rollup(access_levels(spark, tables_dir))


def coverage_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequally basic coverage is spread over each country's areas, per year."""
    return areas.coverage_inequality(access_levels(spark, tables_dir))


def steady_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the series closest to its reported basic coverage that never falls."""
    return series.steady_coverage(access_levels(spark, tables_dir))


def coverage_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's periods of steady trend in basic coverage."""
    return series.coverage_breaks(access_levels(spark, tables_dir))


def similar_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's five closest peers by water profile."""
    return peers.similar_areas(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def estimate_safe_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safely managed water of every area and year, as reported and as estimated."""
    return areas.estimate_safe_water(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def access_supply_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access and supply measures of the same area and year in one wide row."""
    return quality.access_supply_join(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-year pairs with more than one access row, and how many versions."""
    return quality.duplicate_key_report(access_levels(spark, tables_dir))


def conflicting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-year pairs whose access rows disagree on basic, with the values."""
    return quality.conflicting_revisions(access_levels(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct supply rows with their number of copies."""
    return quality.exact_duplicate_rows(supply_levels(spark, tables_dir))


def out_of_range_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every percentage outside 0..100 in either table."""
    return quality.out_of_range_values(_both_tables(spark, tables_dir, ACCESS_SHARES, SUPPLY_MEASURES))


def share_sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access rows whose four service shares are reported but do not add up to 100."""
    return quality.share_sum_check(access_levels(spark, tables_dir), ACCESS_SHARES)


def name_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-years whose country name differs between the access and supply tables."""
    return quality.name_mismatch_report(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def name_variants_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes spelled with more than one country name."""
    return quality.name_variants_per_code(access_levels(spark, tables_dir))


def unmatched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-year pairs reported in only one of the two tables."""
    return quality.unmatched_pairs(access_levels(spark, tables_dir), supply_levels(spark, tables_dir))


def validate_access_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-by-rule violation counts of the access table, and whether each passed.

    The report is returned either way, and published as ``wellspring.access_table_checks``:
    a later job passes that table to :func:`wellspring.operators.quality.require_valid`, which
    stops it if the access table was rejected.
    """
    db = ensure_database(spark)
    checks = quality.validate_access_table(access_levels(spark, tables_dir), ACCESS_SHARES)
    report = publish(checks.coalesce(1).write, spark, f"`{db}`.access_table_checks")
    try:
        quality.require_valid(report)
    except quality.TableRejected as rejected:
        log.warning("access table %s: %s", tables_dir, rejected)
    return report
