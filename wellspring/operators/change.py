"""Change of an area's level over time: year-to-year change, first full year, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.aggregates import FULL

REPLACEMENT_CHARACTER = "\ufffd"


def _agreed(values_min, values_max):
    """The common value when all values agree, else NULL."""
    return F.when(values_min == values_max, values_min)


def area_level_change(df: DataFrame, base_year: int, comparison_year: int, measure: str = "basic") -> DataFrame:
    """Per code observed in both years: each year's agreed value and the change.

    A year's value is the code's observed value when all its rows in that year
    agree, else NULL (and ``ambiguous`` is true).  One aggregate per code.
    """
    b = F.col("year") == base_year
    c = F.col("year") == comparison_year
    m = F.col(measure)
    per_code = (
        df.where(F.col("year").isin(base_year, comparison_year) & m.isNotNull())
        .groupBy("code")
        .agg(
            F.min(F.when(b, m)).alias("b_min"),
            F.max(F.when(b, m)).alias("b_max"),
            F.min(F.when(c, m)).alias("c_min"),
            F.max(F.when(c, m)).alias("c_max"),
        )
        .where(F.col("b_min").isNotNull() & F.col("c_min").isNotNull())
    )
    base_col = f"{measure}_{base_year}"
    comp_col = f"{measure}_{comparison_year}"
    return per_code.select(
        "code",
        _agreed(F.col("b_min"), F.col("b_max")).alias(base_col),
        _agreed(F.col("c_min"), F.col("c_max")).alias(comp_col),
    ).select(
        "code",
        base_col,
        comp_col,
        (F.col(comp_col) - F.col(base_col)).alias("change"),
        (F.col(base_col).isNull() | F.col(comp_col).isNull()).alias("ambiguous"),
    )


def reached_full_coverage(
    df: DataFrame, base_year: int, comparison_year: int, level: int = FULL, measure: str = "basic"
) -> DataFrame:
    """Codes below ``level`` in the base year and exactly at it in the comparison year.

    Codes with an ambiguous or missing value in either year are excluded.
    """
    change = area_level_change(df, base_year, comparison_year, measure)
    base_col = f"{measure}_{base_year}"
    comp_col = f"{measure}_{comparison_year}"
    return change.where((F.col(base_col) < level) & (F.col(comp_col) == level)).select("code", base_col)


def group_mean_change(
    df: DataFrame, base_year: int, comparison_year: int, measure: str = "basic", entity: str = "country"
) -> DataFrame:
    """Per entity observed in both years: the mean of ``measure`` in each year and the change.

    Means are over the entity's area rows with the measure present (repeats
    included); one aggregate per entity, so a large country adds only to
    map-side sums.
    """
    b = F.col("year") == base_year
    c = F.col("year") == comparison_year
    m = F.col(measure)
    base_col, comp_col = f"mean_{base_year}", f"mean_{comparison_year}"
    per_entity = (
        df.where(F.col("year").isin(base_year, comparison_year) & m.isNotNull())
        .groupBy(F.col(entity).alias(entity))
        .agg(
            F.avg(F.when(b, m)).alias(base_col),
            F.avg(F.when(c, m)).alias(comp_col),
            F.count(F.when(b, m)).alias(f"n_{base_year}"),
            F.count(F.when(c, m)).alias(f"n_{comparison_year}"),
        )
        .where(F.col(base_col).isNotNull() & F.col(comp_col).isNotNull())
    )
    return per_entity.withColumn("change", F.col(comp_col) - F.col(base_col))


def first_full_year(df: DataFrame, level: int = FULL, measure: str = "basic") -> DataFrame:
    """Per code ever exactly at ``level``: its first such year and number of such years."""
    years = df.where(F.col(measure) == level).select("code", "year").distinct()
    return years.groupBy("code").agg(
        F.min("year").alias("first_full_year"), F.count(F.lit(1)).alias("n_full_years")
    )


def trend_per_area(df: DataFrame, measure: str = "basic", stated: str = "basic_rate_change") -> DataFrame:
    """Per code with points in two or more years: least-squares slope of measure on year.

    ``slope = covar_pop(year, value) / var_pop(year)`` from numerically stable
    streaming moments.  ``stated_rate`` is the code's stated yearly change when
    all its non-NULL values agree, else NULL.
    """
    m = F.col(measure)
    x = F.when(m.isNotNull(), F.col("year").cast("double"))
    per_code = df.groupBy("code").agg(
        F.count(m).alias("n_points"),
        F.covar_pop(x, m.cast("double")).alias("cov"),
        F.var_pop(x).alias("var"),
        F.min(x).alias("first_year"),
        F.max(x).alias("last_year"),
        F.min(stated).alias("s_min"),
        F.max(stated).alias("s_max"),
    )
    # Merged moments of identical years can differ from 0 by rounding, so the
    # years themselves tell whether the points span two of them.
    return per_code.where("first_year < last_year").select(
        "code",
        "n_points",
        (F.col("cov") / F.col("var")).alias("slope"),
        _agreed(F.col("s_min"), F.col("s_max")).alias("stated_rate"),
    )


def name_repair(access: DataFrame, supply: DataFrame) -> DataFrame:
    """Restore names damaged to U+FFFD from the other table's spelling of the same area.

    Candidates are distinct names on rows of ``supply`` sharing ``(code, year)``
    with a row carrying the damaged name, with the same length and equal
    characters wherever the damaged name is intact.  The repair is the single
    candidate, NULL when there are none or several.
    """
    damaged = (
        access.where(F.instr(F.col("country"), REPLACEMENT_CHARACTER) > 0)
        .select("code", "year", F.col("country").alias("access_name"))
        .distinct()
    )
    # Repeats are removed after the join, when only the few damaged areas are left.
    spellings = supply.where(F.col("country").isNotNull()).select("code", "year", F.col("country").alias("supply_name"))
    a, b = F.col("access_name"), F.col("supply_name")
    one = F.lit(1)
    fits = (F.length(a) == F.length(b)) & F.forall(
        F.sequence(one, F.length(a)),
        lambda i: (F.substr(a, i, one) == F.lit(REPLACEMENT_CHARACTER)) | (F.substr(a, i, one) == F.substr(b, i, one)),
    )
    candidates = (
        damaged.join(spellings, ["code", "year"])
        .where(fits)
        .select("access_name", "supply_name")
        .distinct()
    )
    per_name = candidates.groupBy("access_name").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("supply_name").alias("only")
    )
    names = damaged.select("access_name").distinct()
    return names.join(per_name, "access_name", "left").select(
        "access_name",
        F.when(F.col("n_candidates") == 1, F.col("only")).alias("repaired_name"),
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates"),
    )
