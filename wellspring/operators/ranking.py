"""Rankings: sorted listings, dense ranks and the lowest k rows per year.

Ranks within a year are never computed with a window partitioned by year,
which would send a whole year (possibly a third of the data) to one task.
Instead the distinct levels of each year are ranked in a small table, which
is written to the checkpoint folder once, counted, and joined back to the
rows with a broadcast when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.joins import broadcast_if_small
from wellspring.operators.selection import observed_in_year


def ranking(df: DataFrame, measure: str, year: int, *, entity: str = "country", with_year: bool = False) -> DataFrame:
    """All observed ``(measure, entity)`` rows of a year, ascending by level then name.

    Every row is returned, not only the smallest; NULL names sort last.
    """
    rows = observed_in_year(df, measure, year, entity=entity)
    cols = [measure, entity] + (["year"] if with_year else [])
    # A row-unique last sort key lets range partitioning split a long run of
    # tied rows (one hot country at one level) over several tasks; rows tied
    # on level and name are identical in the output, so the order is unchanged.
    return (
        rows.select(*cols, F.monotonically_increasing_id().alias("_tie"))
        .orderBy(F.asc(measure), F.asc_nulls_last(entity), "_tie")
        .drop("_tie")
    )


def surface_ranking(df: DataFrame, year: int, measure: str = "surface") -> DataFrame:
    """One year's observed surface-water levels with their countries, smallest first."""
    return ranking(df, measure, year)


def premises_ranking(df: DataFrame, year: int, measure: str = "access_on_premises") -> DataFrame:
    """One year's observed on-premises levels with country and year, by level then country."""
    return ranking(df, measure, year, with_year=True)


def _level_table(df: DataFrame, measure: str) -> DataFrame:
    """Rows per ``(year, level)`` over rows with ``measure`` present."""
    return df.where(F.col(measure).isNotNull()).groupBy("year", F.col(measure).alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def rank_within_year(df: DataFrame, measure: str = "basic") -> DataFrame:
    """Every observed row with its dense rank by ``measure`` within its year, lowest first."""
    levels = _level_table(df, measure).select(
        "year",
        "level",
        F.dense_rank().over(Window.partitionBy("year").orderBy("level")).cast("int").alias("level_rank"),
    )
    rows = df.where(F.col(measure).isNotNull()).select("year", "code", F.col(measure).alias("level"))
    ranked = rows.join(broadcast_if_small(levels, materialize=True), ["year", "level"])
    return ranked.select("year", "code", F.col("level").alias(measure), "level_rank")


def lowest_k(df: DataFrame, k: int = 10, measure: str = "basic") -> DataFrame:
    """Per year, rows whose position (1 + rows of the year with a smaller value) is at most ``k``.

    Ties with the k-th row are kept, so a year may return more than ``k`` rows.
    """
    levels = _level_table(df, measure)
    w = Window.partitionBy("year").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    positioned = levels.select(
        "year",
        "level",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("position"),
    ).where(F.col("position") <= k)
    rows = df.where(F.col(measure).isNotNull()).select("year", "code", "country", F.col(measure).alias("level"))
    picked = rows.join(broadcast_if_small(positioned, materialize=True), ["year", "level"])
    return picked.select("year", "code", "country", F.col("level").alias(measure), "position")
