"""The lowest and highest tie groups of a year, and who left or entered them.

A year's *lowest* (*highest*) group is the set of rows whose measure equals
the year's minimum (maximum) observed value.  Groups are computed without
joining raw rows: rows are first folded into :func:`level_members` (one row
per year, level and name), then each year keeps the two extreme levels by a
``min`` / ``max`` over ``(level, size, names)`` structs, which also combines
map-side.  Movement between years is a single aggregate over the members of
the extreme groups, flagging in which year each name appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.names import expand_sorted, name_count
from wellspring.operators.aggregates import FULL, level_members
from wellspring.operators.joins import broadcast_if_small

LOWEST, HIGHEST = "lowest", "highest"


def first_two_years(df: DataFrame, period: str = "year") -> DataFrame:
    """The base year and comparison year: the two smallest distinct years.

    One row, or no row when fewer than two years exist.  Later years are ignored.
    """
    return (
        df.select(F.col(period).alias("year"))
        .distinct()
        .orderBy("year")
        .limit(2)
        .agg(
            F.min("year").alias("base_year"),
            F.max("year").alias("comparison_year"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") == 2)
        .drop("n")
    )


def _pair_years(pair: DataFrame) -> DataFrame:
    """``(base_year, comparison_year)`` rows to ``(year, role)`` rows."""
    return pair.select(
        F.explode(
            F.array(
                F.struct(F.col("base_year").alias("year"), F.lit("base").alias("role")),
                F.struct(F.col("comparison_year").alias("year"), F.lit("comparison").alias("role")),
            )
        ).alias("p")
    ).select("p.*")


def year_pair(base_year: int, comparison_year: int, like: DataFrame) -> DataFrame:
    """A one-row ``(base_year, comparison_year)`` frame for explicit years."""
    return like.sparkSession.range(1).select(
        F.lit(base_year).cast("int").alias("base_year"),
        F.lit(comparison_year).cast("int").alias("comparison_year"),
    )


def _extreme_structs(members: DataFrame) -> DataFrame:
    """Per year: ``lo`` and ``hi`` structs of ``(level, n_countries, pairs)``."""
    per_level = members.groupBy("year", "level").agg(
        F.sum("n").alias("n_countries"), F.collect_list(name_count()).alias("pairs")
    )
    shape = F.struct("level", "n_countries", "pairs")
    return per_level.groupBy("year").agg(F.min(shape).alias("lo"), F.max(shape).alias("hi"))


def extremes(
    df: DataFrame,
    measure: str = "basic",
    entity: str = "country",
    *,
    years: DataFrame | None = None,
    as_list: bool = True,
) -> DataFrame:
    """For every year (or the years of ``years``), the lowest and highest groups.

    Rows: ``year, extreme, level, n_countries, countries``.  ``n_countries``
    counts rows at the level, repeats and NULL names included; ``countries``
    lists the non-NULL names once per row in binary order.  A year with no
    observed value gives no rows.  With ``as_list=False`` the names stay long:
    ``year, extreme, level, country, n``.
    """
    members = level_members(df, measure, entity)
    if years is not None:
        # ``years`` holds a handful of rows (a year pair), so it is broadcast.
        members = members.join(F.broadcast(years.select("year").distinct()), "year", "left_semi")
    return extremes_from_members(members, as_list=as_list)


def extremes_from_members(members: DataFrame, *, as_list: bool = True) -> DataFrame:
    """:func:`extremes` over pre-folded ``year, level, country, n`` member rows."""
    ext = _extreme_structs(members)
    both = ext.select(
        "year",
        F.explode(
            F.array(
                F.struct(F.lit(LOWEST).alias("extreme"), F.col("lo").alias("g")),
                F.struct(F.lit(HIGHEST).alias("extreme"), F.col("hi").alias("g")),
            )
        ).alias("e"),
    ).select("year", "e.extreme", F.col("e.g.level").alias("level"), F.col("e.g.n_countries").alias("n_countries"), F.col("e.g.pairs").alias("pairs"))
    if as_list:
        return both.select(
            "year", "extreme", "level", "n_countries", expand_sorted(F.col("pairs")).alias("countries")
        )
    return both.select(
        "year", "extreme", "level", F.explode("pairs").alias("p")
    ).select("year", "extreme", "level", F.col("p.name").alias("country"), F.col("p.n").alias("n"))


def extreme_group(df: DataFrame, year: int, extreme: str, measure: str = "basic", entity: str = "country") -> DataFrame:
    """One year's lowest or highest level with its size and sorted names."""
    ext = extremes(df.where(F.col("year") == year), measure, entity)
    return ext.where(F.col("extreme") == extreme).select("level", "n_countries", "countries")


def lowest_group(df: DataFrame, year: int, measure: str = "basic", entity: str = "country") -> DataFrame:
    """A year's minimum observed level with every row tied at it."""
    return extreme_group(df, year, LOWEST, measure, entity)


def highest_group(df: DataFrame, year: int, measure: str = "basic", entity: str = "country") -> DataFrame:
    """A year's maximum observed level (need not be 100) with every row tied at it."""
    return extreme_group(df, year, HIGHEST, measure, entity)


def extremes_report(
    df: DataFrame,
    measure: str = "basic",
    entity: str = "country",
    pair: DataFrame | None = None,
) -> DataFrame:
    """Lowest and highest groups for the base and comparison years.

    ``pair`` is a one-row ``(base_year, comparison_year)`` frame; by default
    the two smallest years of ``df``.
    """
    pair = first_two_years(df) if pair is None else pair
    return extremes(df, measure, entity, years=_pair_years(pair))


def _year_bounds(df: DataFrame, measure: str, years: DataFrame | None = None) -> DataFrame:
    """Per year with an observed value: its minimum ``lo`` and maximum ``hi``.

    One row per year, so the result is tiny whatever the table size.
    """
    rows = df.where(F.col(measure).isNotNull())
    if years is not None:
        rows = rows.join(F.broadcast(years.select("year").distinct()), "year", "left_semi")
    return rows.groupBy("year").agg(F.min(measure).alias("lo"), F.max(measure).alias("hi"))


def _members_at_bounds(df: DataFrame, bounds: DataFrame, measure: str, entity: str) -> DataFrame:
    """``year, extreme, country`` of every row at its year's minimum or maximum.

    ``bounds`` has one row per year; callers hint it for broadcast when its
    size allows, so rows are matched where they are read and never shuffled.
    A row at a level that is both minimum and maximum belongs to both groups.
    """
    m = F.col(measure)
    at = df.where(m.isNotNull()).select("year", measure, F.col(entity).alias("country")).join(bounds, "year")
    return (
        at.where((m == F.col("lo")) | (m == F.col("hi")))
        .select(
            "year",
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(m == F.col("lo"), F.lit(LOWEST)),
                        F.when(m == F.col("hi"), F.lit(HIGHEST)),
                    )
                )
            ).alias("extreme"),
            "country",
        )
    )


def _seen_by_extreme(years: DataFrame) -> DataFrame:
    """Each row of ``years`` once per extreme (a tiny table of observed years)."""
    return years.select("*", F.explode(F.array(F.lit(LOWEST), F.lit(HIGHEST))).alias("extreme"))


def movement(
    df: DataFrame,
    pair: DataFrame,
    measure: str = "basic",
    entity: str = "country",
    directions: tuple[str, ...] = ("left",),
) -> DataFrame:
    """Names that left (or entered) each extreme group between the years of ``pair``.

    ``left``: in the base year's group and not in the comparison year's group
    of the same extreme; ``entered``: the reverse.  Leaving does not imply a
    changed value: the extreme may have moved, or the name may be unobserved
    in the comparison year.  No rows unless both years have observed values.

    The plan reads the table twice (the year bounds, then the rows at them),
    never shuffles raw rows and aggregates only the distinct names of the
    two years' extreme groups.
    """
    roles = _pair_years(pair)
    # At most two rows: the bounds of the pair's years.
    bounds = F.broadcast(_year_bounds(df, measure, roles))
    members = _members_at_bounds(df, bounds, measure, entity).join(F.broadcast(roles), "year")
    flags = members.where(F.col("country").isNotNull()).groupBy("extreme", "country").agg(
        F.max(F.col("role") == "base").alias("in_base"),
        F.max(F.col("role") == "comparison").alias("in_comparison"),
    )
    # Both years must be observed: a year has bounds only if it has a value.
    observed = (
        _seen_by_extreme(bounds.join(F.broadcast(roles), "year"))
        .groupBy("extreme")
        .agg(F.count_distinct("role").alias("n_roles"))
        .where(F.col("n_roles") == 2)
        .select("extreme")
    )
    flags = flags.join(F.broadcast(observed), "extreme", "left_semi")
    parts = []
    if "left" in directions:
        parts.append(flags.where(F.col("in_base") & ~F.col("in_comparison")).select("extreme", F.lit("left").alias("direction"), "country"))
    if "entered" in directions:
        parts.append(flags.where(F.col("in_comparison") & ~F.col("in_base")).select("extreme", F.lit("entered").alias("direction"), "country"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movement_report(df: DataFrame, measure: str = "basic", entity: str = "country") -> DataFrame:
    """Names that left the lowest and the highest group between the two first years."""
    return movement(df, first_two_years(df), measure, entity).select("extreme", "country")


def movement_between_years(
    df: DataFrame, base_year: int, comparison_year: int, measure: str = "basic", entity: str = "country"
) -> DataFrame:
    """Leavers and entrants of both extreme groups between two chosen years."""
    pair = year_pair(base_year, comparison_year, df)
    subset = df.where(F.col("year").isin(base_year, comparison_year))
    return movement(subset, pair, measure, entity, directions=("left", "entered"))


def movement_consecutive_years(df: DataFrame, measure: str = "basic", entity: str = "country") -> DataFrame:
    """For each year and the next year present, the names that left each extreme group.

    Consecutive pairs come from the distinct years of the whole table, so a
    year without observed values still breaks the chain (and its pairs give
    no rows).  Year tables (distinct years, per-year bounds) have one row per
    year; they are written to the checkpoint folder, counted and broadcast,
    so the rows at the bounds are matched where they are read.
    """
    # The distinct years form a tiny table; ordering them needs no partitioning.
    years = df.select("year").distinct()
    pairs = broadcast_if_small(
        years.select("year", F.lead("year").over(Window.orderBy("year")).alias("next_year")).where(
            F.col("next_year").isNotNull()
        ),
        materialize=True,
    )
    bounds = broadcast_if_small(_year_bounds(df, measure), materialize=True)
    members = _members_at_bounds(df, bounds, measure, entity).where(F.col("country").isNotNull())
    # Each member is a base member of the pair starting at its year and a
    # comparison member of the pair ending at its year.
    as_base = members.join(pairs, "year").select(
        F.col("year").alias("base_year"), F.col("next_year").alias("comparison_year"), "extreme", "country", F.lit(True).alias("b")
    )
    ending = pairs.select(F.col("next_year").alias("year"), F.col("year").alias("base_year"))
    as_comparison = members.join(ending, "year").select(
        "base_year", F.col("year").alias("comparison_year"), "extreme", "country", F.lit(False).alias("b")
    )
    flags = as_base.unionByName(as_comparison).groupBy("base_year", "comparison_year", "extreme", "country").agg(
        F.max("b").alias("in_base"), F.max(~F.col("b")).alias("in_comparison")
    )
    # A pair counts only when its comparison year has observed values (the
    # base year does whenever it has members).
    observed_pairs = pairs.join(bounds.select(F.col("year").alias("next_year")), "next_year", "left_semi").select(
        F.col("year").alias("base_year")
    )
    return (
        flags.where(F.col("in_base") & ~F.col("in_comparison"))
        .join(observed_pairs, "base_year", "left_semi")
        .select("base_year", "comparison_year", "extreme", "country")
    )


def _group_flags(df: DataFrame, base_year: int, comparison_year: int, level: int, measure: str, entity: str) -> DataFrame:
    at_level = df.where(
        F.col("year").isin(base_year, comparison_year) & (F.col(measure) == level) & F.col(entity).isNotNull()
    )
    return at_level.groupBy(F.col(entity).alias("country")).agg(
        F.max(F.col("year") == base_year).alias("in_base"),
        F.max(F.col("year") == comparison_year).alias("in_comparison"),
    )


def group_difference(
    df: DataFrame, base_year: int, comparison_year: int, level: int = FULL, measure: str = "basic", entity: str = "country"
) -> DataFrame:
    """Distinct names at ``level`` in the base year and not at it in the comparison year."""
    flags = _group_flags(df, base_year, comparison_year, level, measure, entity)
    return flags.where(F.col("in_base") & ~F.col("in_comparison")).select("country")


def group_entrants(
    df: DataFrame, base_year: int, comparison_year: int, level: int = FULL, measure: str = "basic", entity: str = "country"
) -> DataFrame:
    """Distinct names at ``level`` in the comparison year that were not at it in the base year."""
    flags = _group_flags(df, base_year, comparison_year, level, measure, entity)
    return flags.where(F.col("in_comparison") & ~F.col("in_base")).select("country")
