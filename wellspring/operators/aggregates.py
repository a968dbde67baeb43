"""Counts, coverage tables, level indexes and histograms.

All aggregates are two-phase (partial aggregation before the shuffle), so a
hot country or year only adds rows to map-side buffers, never to one reducer.
Name lists are built from pre-aggregated ``(name, n)`` pairs (see
:mod:`wellspring.functions.names`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.names import distinct_sorted, expand_sorted, name_count
from wellspring.functions.reshape import stack_blocks

FULL = 100


def row_count(df: DataFrame) -> DataFrame:
    """All rows, including those with no measures: ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_years(df: DataFrame, period: str = "year") -> DataFrame:
    """Years present in the table, ascending."""
    return df.select(period).distinct().orderBy(period)


def _restricted(measure: str, threshold: int) -> Column:
    return F.count_if(F.col(measure) < threshold)


def _full(measure: str, threshold: int) -> Column:
    return F.count_if(F.col(measure) == threshold)


def count_restricted(
    df: DataFrame, year: int, measure: str = "basic", threshold: int = FULL, period: str = "year"
) -> DataFrame:
    """Rows of ``year`` with ``measure`` below ``threshold`` (rows, not distinct names)."""
    return df.where(F.col(period) == year).agg(_restricted(measure, threshold).alias("n_restricted"))


def count_full(
    df: DataFrame, year: int, measure: str = "basic", threshold: int = FULL, period: str = "year"
) -> DataFrame:
    """Rows of ``year`` with ``measure`` exactly ``threshold``; values above do not count."""
    return df.where(F.col(period) == year).agg(_full(measure, threshold).alias("n_full"))


def coverage_by_year(
    df: DataFrame, measure: str = "basic", threshold: int = FULL, period: str = "year"
) -> DataFrame:
    """Restricted and full counts for every year in one scan.

    Years whose rows all lack the measure show ``0, 0``.
    """
    return df.groupBy(period).agg(
        _restricted(measure, threshold).alias("n_restricted"),
        _full(measure, threshold).alias("n_full"),
    )


def coverage_by_country_year(
    df: DataFrame, measure: str = "basic", threshold: int = FULL, entity: str = "country"
) -> DataFrame:
    """Per entity (NULL names form their own group) and year: rows, restricted, full."""
    return df.groupBy(entity, "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _restricted(measure, threshold).alias("n_restricted"),
        _full(measure, threshold).alias("n_full"),
    )


def coverage_share(
    df: DataFrame, measure: str = "basic", threshold: int = FULL, entity: str = "country"
) -> DataFrame:
    """Per entity and year: observed rows, rows at ``threshold`` and their share.

    ``full_share`` is ``n_full / n_observed`` (NULL without observed rows), so
    entities of very different sizes can be compared.
    """
    return df.groupBy(entity, "year").agg(
        F.count(measure).alias("n_observed"),
        _full(measure, threshold).alias("n_full"),
    ).withColumn("full_share", F.col("n_full") / F.nullif(F.col("n_observed"), F.lit(0)))


def level_members(
    df: DataFrame, measure: str = "basic", entity: str = "country", period: str = "year"
) -> DataFrame:
    """Rows per ``(period, level, entity)`` over rows with the measure present.

    This is the compact form of every tie group: at most one row per distinct
    name and level, however many rows share them.
    """
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy(F.col(period).alias("year"), F.col(measure).alias("level"), F.col(entity).alias("country"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def level_index(
    df: DataFrame, year: int, measure: str = "basic", entity: str = "country", *, as_list: bool = True
) -> DataFrame:
    """For one year, each observed level with its sorted country names, ascending by level.

    A name appears once per row at that level.  With ``as_list=False`` the
    result stays long: ``level, country, n`` (one row per distinct name).
    """
    members = level_members(df.where(F.col("year") == year), measure, entity)
    if not as_list:
        return members.select("level", "country", "n")
    return (
        members.groupBy("level")
        .agg(F.collect_list(name_count()).alias("pairs"))
        .select("level", expand_sorted(F.col("pairs")).alias("countries"))
        .orderBy("level")
    )


def level_index_all_years(df: DataFrame, measure: str = "basic", entity: str = "country") -> DataFrame:
    """Per year and observed level: rows, distinct names and their sorted list."""
    return (
        level_members(df, measure, entity)
        .groupBy("year", "level")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("country").alias("n_distinct_countries"),
            F.collect_list(name_count()).alias("pairs"),
        )
        .select(
            "year",
            "level",
            "n_rows",
            "n_distinct_countries",
            distinct_sorted(F.col("pairs")).alias("countries"),
        )
    )


def level_histogram(df: DataFrame, year: int, measure: str = "access_on_premises") -> DataFrame:
    """Rows per level of ``measure`` in ``year``, highest level first (not by count)."""
    return (
        df.where((F.col("year") == year) & F.col(measure).isNotNull())
        .groupBy(measure)
        .count()
        .orderBy(F.desc(measure))
    )


def level_histogram_counts(df: DataFrame, measure: str = "access_on_premises") -> DataFrame:
    """Rows per level of ``measure`` over all rows of ``df`` (NULL levels form a group).

    This is the histogram applied to an already filtered input, such as a
    ranking, which is how a report chains it.
    """
    return df.groupBy(measure).count().orderBy(F.desc(measure))


def level_histogram_by_year(df: DataFrame, measure: str = "access_on_premises") -> DataFrame:
    """Per year, rows per present level of ``measure``."""
    return df.where(F.col(measure).isNotNull()).groupBy("year", measure).count()


def coverage_all_measures(tables: dict[str, tuple[DataFrame, list[str]]], threshold: int = FULL) -> DataFrame:
    """Below / at / above ``threshold`` and missing counts per table, measure and year.

    ``tables`` maps a source name to ``(df, measures)``.  Each table is read
    once: one aggregate per year holds every measure's counts, and only that
    small result is reshaped into rows.
    """
    parts = []
    for source, (df, measures) in tables.items():
        aggs = []
        for m in measures:
            c = F.col(m)
            aggs += [
                F.count_if(c < threshold).alias(f"{m}__below"),
                F.count_if(c == threshold).alias(f"{m}__full"),
                F.count_if(c > threshold).alias(f"{m}__above"),
                F.count_if(c.isNull()).alias(f"{m}__missing"),
            ]
        wide = df.groupBy("year").agg(*aggs)
        blocks = {
            m: [F.col(f"{m}__{k}") for k in ("below", "full", "above", "missing")] for m in measures
        }
        long = stack_blocks(wide, ["year"], blocks, ["n_below", "n_full", "n_above", "n_missing"])
        parts.append(
            long.select(
                F.lit(source).alias("source"),
                F.col("label").alias("measure"),
                "year",
                "n_below",
                "n_full",
                "n_above",
                "n_missing",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_profile(
    tables: dict[str, tuple[DataFrame, list[str]]], key_columns: tuple[str, ...] = ("code", "country")
) -> DataFrame:
    """Rows and NULLs per table, column and year, plus rows with every measure missing.

    ``tables`` maps a source name to ``(df, measures)``; the profiled columns
    are every column except ``year``.
    """
    parts = []
    for source, (df, measures) in tables.items():
        columns = [c for c in df.columns if c != "year"]
        all_missing = F.count_if(F.coalesce(*[F.col(m) for m in measures]).isNull())
        wide = df.groupBy("year").agg(
            F.count(F.lit(1)).alias("__rows"),
            all_missing.alias("__all_missing"),
            *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in columns],
        )
        blocks = {c: [F.col(f"{c}__null")] for c in columns}
        long = stack_blocks(wide, ["year", "__rows", "__all_missing"], blocks, ["n_null"])
        parts.append(
            long.select(
                F.lit(source).alias("source"),
                F.col("label").alias("column_name"),
                "year",
                F.col("__rows").alias("n_rows"),
                "n_null",
                F.col("__all_missing").alias("n_all_missing"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_year_stats(df: DataFrame, measure: str = "basic", entity: str = "country") -> DataFrame:
    """Per entity and year: rows, observed values, min, max, mean and lower median.

    The median is the smallest value with at least half of the values at or
    below it (``percentile_disc(0.5)``), whose buffer is a value-to-count map,
    so a hot group costs memory in distinct levels, not in rows.
    """
    return df.groupBy(entity, "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(measure).alias("n_basic"),
        F.min(measure).alias("min_basic"),
        F.max(measure).alias("max_basic"),
        F.avg(measure).alias("mean_basic"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{measure}`)").cast("int").alias("median_basic"),
    )


# Quantile levels reported by default.
DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_quantiles(
    df: DataFrame, measure: str = "basic", quantiles: tuple[float, ...] = DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Per year, approximate quantiles of ``measure`` from a mergeable sketch.

    Relative rank error is about ``1 / accuracy``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy("year")
        .agg(F.percentile_approx(measure, list(quantiles), accuracy).alias("values"))
        .select("year", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"))
        .select("year", F.col("z.q").alias("q"), F.col("z.value").cast("int").alias("value"))
    )


def approx_distinct_codes(df: DataFrame, measure: str = "basic", rsd: float = 0.01) -> DataFrame:
    """Per year, a HyperLogLog estimate of distinct codes reporting ``measure``."""
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("code", rsd).alias("n_codes"))
    )
