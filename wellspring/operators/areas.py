"""Areas and their countries: agreed yearly values, gaps, outlooks and clean names.

An area's *agreed value* of a measure in a year is its reported value when all its rows
of that year that report one agree. Years in which they disagree have none, so repeated
rows change nothing and contradictory ones are not averaged away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.aggregates import FULL
from wellspring.operators.change import REPLACEMENT_CHARACTER
from wellspring.operators.joins import broadcast_if_small


def country_code() -> Column:
    """The part of ``code`` before its first dot: the code of the area's country."""
    return F.substring_index("code", ".", 1)


def agreed_values(df: DataFrame, measure: str = "basic", *, by_code: bool = False) -> DataFrame:
    """``code, year`` and the agreed value of ``measure``, where there is one.

    With ``by_code`` there is one row per code, ``code, series``: its pairs of year and agreed
    value in order. Rows are then shuffled once, by code, after each task has dropped repeats.
    """
    known = df.where(F.col(measure).isNotNull())
    if by_code:
        pairs = known.groupBy("code").agg(F.sort_array(F.collect_set(F.struct("year", measure))).alias("pairs"))

        def same_year(pair: Column, place: Column) -> Column:
            other = F.get("pairs", place)
            return other.isNotNull() & pair["year"].eqNullSafe(other["year"])

        # The pairs are different and in order, so values of a year that disagree are neighbours.
        agreed = F.filter("pairs", lambda pair, i: ~same_year(pair, i - 1) & ~same_year(pair, i + 1))
        return pairs.select("code", agreed.alias("series")).where(F.size("series") > 0)
    per_year = known.groupBy("code", "year").agg(F.min(measure).alias(measure), F.max(measure).alias("highest"))
    return per_year.where(F.col(measure) == F.col("highest")).drop("highest")


def safe_water_gap(access: DataFrame, supply: DataFrame) -> DataFrame:
    """Basic and safely managed water per area in the latest year with both, and their gap.

    Both sides are aggregated by ``(code, year)``, so the join needs no shuffle of its own.
    """
    both = agreed_values(access, "basic").join(agreed_values(supply, "safely_managed"), ["code", "year"])
    latest = both.groupBy("code").agg(F.max(F.struct("year", "basic", "safely_managed")).alias("latest"))
    return latest.select("code", "latest.*", (F.col("latest.basic") - F.col("latest.safely_managed")).alias("gap"))


def national_vs_areas(df: DataFrame) -> DataFrame:
    """Each country's own basic coverage beside that of its areas in the same year.

    Areas are counted per level before they meet the national value, so a country with
    very many areas is as small as one with few from then on.
    """
    values = agreed_values(df)
    is_area = F.contains("code", F.lit("."))
    national = values.where(~is_area).select(F.col("code").alias("country_code"), "year", F.col("basic").alias("national_basic"))
    levels = values.where(is_area).groupBy(country_code().alias("country_code"), "year", "basic").agg(F.count("*").alias("n"))
    compared = levels.join(national, ["country_code", "year"]).groupBy("country_code", "year", "national_basic").agg(
        F.sum("n").alias("n_areas"),
        F.min("basic").alias("lowest_basic"),
        F.max("basic").alias("highest_basic"),
        (F.sum(F.col("basic") * F.col("n")) / F.sum("n")).alias("mean_basic"),
        F.sum(F.when(F.col("basic") < F.col("national_basic"), F.col("n")).otherwise(0)).alias("n_below"),
    )
    return compared.withColumn("outside_range", ~F.col("national_basic").between(F.col("lowest_basic"), F.col("highest_basic")))


def fill_missing_years(df: DataFrame) -> DataFrame:
    """Each area's basic coverage for every year from its first to its last value.

    Years without an agreed value lie on the straight line between their neighbours
    that have one, and are marked ``estimated``.
    """
    by_year = Window.partitionBy("code").orderBy("year")
    steps = agreed_values(df).select("code", "year", "basic", F.lead("year").over(by_year).alias("next_year"), F.lead("basic").over(by_year).alias("next_basic"))
    years = F.sequence("year", F.coalesce(F.col("next_year") - 1, "year"))
    filled = steps.withColumn("at", F.explode(years))
    rise = (F.col("next_basic") - F.col("basic")) * (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    estimated = F.col("at") > F.col("year")
    return filled.select("code", F.col("at").alias("year"), (F.col("basic") + F.when(estimated, rise).otherwise(0.0)).alias("basic"), estimated.alias("estimated"))


def full_coverage_outlook(df: DataFrame, stated: str = "basic_rate_change") -> DataFrame:
    """When each area reaches full basic coverage at its stated yearly change.

    ``full_year`` is NULL for areas that never will: those below full coverage whose rate
    is not positive, unknown, contradictory or not a finite number.
    """
    agreed = F.when(F.col("low") == F.col("high"), F.struct("year", F.col("low").alias("basic")))
    per_year = df.groupBy("code", "year").agg(F.min("basic").alias("low"), F.max("basic").alias("high"), F.min(stated).alias("rate_low"), F.max(stated).alias("rate_high"))
    per_code = per_year.groupBy("code").agg(F.max(agreed).alias("last"), F.min("rate_low").alias("rate_low"), F.max("rate_high").alias("rate_high")).where("last IS NOT NULL")
    # NaN is greater than every number, infinity included.
    rate = F.when((F.col("rate_low") == F.col("rate_high")) & (F.abs("rate_low") < float("inf")), F.col("rate_low"))
    known = per_code.select("code", F.col("last.year").alias("last_year"), F.col("last.basic").alias("last_basic"), rate.alias("stated_rate"))
    reached = F.when(F.col("last_basic") >= FULL, F.col("last_year").cast("double"))
    ahead = F.when(F.col("stated_rate") > 0, F.col("last_year") + (FULL - F.col("last_basic")) / F.col("stated_rate"))
    return known.withColumn("full_year", F.coalesce(reached, ahead))


def country_lookup(*tables: DataFrame) -> DataFrame:
    """One clean name per country code, from all rows of ``tables``.

    The intact name found on most rows wins, the smallest on a tie; spaces around a name
    are ignored, and names with U+FFFD are damaged. Rows are counted per spelling first,
    so a country with very many rows is as small as any other from then on.
    """
    rows = tables[0].select("code", "country")
    for table in tables[1:]:
        rows = rows.union(table.select("code", "country"))
    spellings = rows.groupBy(country_code().alias("country_code"), "country").agg(F.count("*").alias("n"))
    name = F.trim("country")
    intact = F.when((name != "") & ~F.contains(name, F.lit(REPLACEMENT_CHARACTER)), name)
    names = spellings.groupBy("country_code", intact.alias("name")).agg(F.sum("n").alias("n"), F.count("country").alias("spelled"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    return names.groupBy("country_code").agg(best["name"].alias("country"), F.sum("spelled").alias("n_names"), F.sum("n").alias("n_rows"))


def area_values(df: DataFrame, measure: str = "basic") -> DataFrame:
    """The agreed values of sub-national areas, those whose code has a dot."""
    return agreed_values(df, measure).where(F.contains("code", F.lit(".")))


def coverage_rollup(df: DataFrame) -> DataFrame:
    """Yearly basic coverage of every region, every country and all areas together.

    Areas are summed up per region first; countries and the total add up those sums, so all
    levels agree and the hot ones are small by then. A region is the part of a code before
    its second dot.
    """
    region = F.substring_index("code", ".", 2).alias("region")
    sums = area_values(df).groupBy("year", country_code().alias("country"), region).agg(
        F.count("*").alias("n"), F.count_if(F.col("basic") == FULL).alias("full"), F.sum("basic").alias("total")
    )
    year, country, region = (F.col(c) for c in ("year", "country", "region"))
    levels = sums.groupingSets([[year, country, region], [year, country], [year]], year, country, region).agg(
        F.grouping("region").alias("above_regions"),
        F.grouping("country").alias("above_countries"),
        F.sum("n").alias("n_areas"),
        F.sum("full").alias("n_full"),
        (F.sum("total") / F.sum("n")).alias("mean_basic"),
    )
    level = F.when(F.col("above_countries") == 1, "all").when(F.col("above_regions") == 1, "country").otherwise("region")
    return levels.select(level.alias("level"), F.coalesce("region", "country", F.lit("all")).alias("place"), "year", "n_areas", "n_full", "mean_basic")


def coverage_inequality(df: DataFrame) -> DataFrame:
    """The Gini coefficient of basic coverage over each country's areas, per year.

    Areas are counted per level first. The differences of all pairs then follow from running
    sums over the levels in order: an area at a level differs from all areas below it by the
    level times their number, less their sum. NULL where the mean is 0.
    """
    levels = area_values(df).groupBy(country_code().alias("country_code"), "year", F.col("basic").cast("double").alias("level")).agg(F.count("*").alias("n"))
    below = Window.partitionBy("country_code", "year").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.col("n"), F.col("n") * F.col("level")
    apart = n * (F.col("level") * F.coalesce(F.sum(n).over(below), F.lit(0)) - F.coalesce(F.sum(total).over(below), F.lit(0.0)))
    summed = levels.withColumn("apart", apart).groupBy("country_code", "year").agg(F.sum(n).alias("n_areas"), F.sum(total).alias("total"), F.sum("apart").alias("apart"))
    gini = F.when(F.col("total") != 0, F.col("apart") / (F.col("n_areas") * F.col("total")))
    return summed.select("country_code", "year", "n_areas", gini.alias("gini"))


def estimate_safe_water(access: DataFrame, supply: DataFrame) -> DataFrame:
    """Safely managed water of every area and year: as reported, and as estimated.

    Water is safely managed if it is on premises, available and clean, so the least of those
    three shares (basic coverage where none is known) says most about it. The estimate is
    the mean of the values reported where that share is the same and the same of the three
    are known. The pair's own value is taken out of that mean, and the mean of all others is
    put in as one more value, so pairs without their like have an estimate too.
    """
    shares = ["access_on_premises", "available_when_needed", "free_from_contamination"]
    managed = F.when(F.min("safely_managed") == F.max("safely_managed"), F.min("safely_managed"))
    pairs = supply.groupBy("code", "year").agg(managed.alias("reported"), *[F.min(s).alias(s) for s in shares])
    basic = access.groupBy("code", "year").agg(F.min("basic").alias("basic"))
    least = F.coalesce(F.least(*shares), "basic", F.lit(-1)).alias("least")
    known = F.concat(*[F.col(s).isNotNull().cast("int").cast("string") for s in shares]).alias("known")
    rows = pairs.join(basic, ["code", "year"], "left").select("code", "year", "reported", least, known)

    # One row per share and combination, whatever the number of areas; so few that one window
    # can hold them all.
    alike = rows.groupBy("least", "known").agg(F.count("reported").alias("n"), F.coalesce(F.sum("reported"), F.lit(0)).alias("total"))
    everything = Window.partitionBy()
    alike = alike.withColumns({"all_n": F.sum("n").over(everything), "all_total": F.sum("total").over(everything)})
    own, one = F.coalesce("reported", F.lit(0)), F.col("reported").isNotNull().cast("int")
    others = F.coalesce(F.try_divide(F.col("all_total") - own, F.col("all_n") - one), F.lit(50.0))
    mean = (F.col("total") - own + others) / (F.col("n") - one + 1)
    joined = rows.join(broadcast_if_small(alike, materialize=True), ["least", "known"])
    return joined.select("code", "year", "reported", F.greatest(F.lit(0.0), F.least(F.lit(100.0), mean)).alias("estimate"))
