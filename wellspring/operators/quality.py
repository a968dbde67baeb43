"""Data-quality checks: repeats, revisions, ranges, sums, names and key coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.reshape import stack_blocks

KEY = ["code", "year"]


def duplicate_key_report(df: DataFrame) -> DataFrame:
    """``(code, year)`` pairs with more than one row, and how many distinct rows each has.

    Rows are folded to distinct full rows first (NULLs equal), so the second
    aggregate sees one row per version.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def conflicting_revisions(df: DataFrame, measure: str = "basic") -> DataFrame:
    """``(code, year)`` pairs whose rows hold two or more distinct values (NULL is a value)."""
    values = df.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(measure)).alias("basic_values"),
        F.max(F.col(measure).isNull()).alias("has_null"),
        F.min(measure).alias("min_basic"),
        F.max(measure).alias("max_basic"),
    )
    return values.where(F.size("basic_values") + F.col("has_null").cast("int") >= 2)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, NULLs equal) with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def out_of_range_values(tables: dict[str, tuple[DataFrame, list[str]]], low: int = 0, high: int = 100) -> DataFrame:
    """Every percentage value outside ``low..high``: ``source, code, year, measure, value``.

    Rows are filtered on any offending measure before being unpivoted, so
    only offending rows are multiplied out.
    """
    parts = []
    for source, (df, measures) in tables.items():
        bad = [(F.col(m) < low) | (F.col(m) > high) for m in measures]
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        flagged = df.where(any_bad).select("code", "year", *measures)
        long = stack_blocks(flagged, ["code", "year"], {m: [F.col(m)] for m in measures}, ["value"])
        parts.append(
            long.where((F.col("value") < low) | (F.col("value") > high)).select(
                F.lit(source).alias("source"), "code", "year", F.col("label").alias("measure"), "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def share_sum_check(df: DataFrame, shares: list[str], total: int = 100) -> DataFrame:
    """Rows whose shares are all present but do not add up to ``total``."""
    present = F.lit(True)
    for s in shares:
        present = present & F.col(s).isNotNull()
    share_sum = sum((F.col(s) for s in shares[1:]), F.col(shares[0]))
    return (
        df.where(present)
        .select("code", "year", share_sum.cast("int").alias("share_sum"))
        .where(F.col("share_sum") != total)
    )


def name_mismatch_report(access: DataFrame, supply: DataFrame) -> DataFrame:
    """``(code, year)`` pairs whose country names differ between two tables.

    One aggregate over both tables gathers the few spellings of each pair, so that
    neither table is shuffled twice.
    """
    # A NULL name is a spelling too; within a struct it is collected like any other.
    name, other = F.struct("country"), F.lit(None).cast("struct<country:string>")
    both = access.select(*KEY, name.alias("a"), other.alias("s")).unionByName(
        supply.select(*KEY, other.alias("a"), name.alias("s"))
    )
    spellings = both.dropna(subset=KEY).groupBy(*KEY).agg(F.collect_set("a").alias("a"), F.collect_set("s").alias("s"))
    pairs = spellings.select(*KEY, F.explode("a").alias("a"), "s").select(*KEY, "a", F.explode("s").alias("s"))
    return pairs.select(
        *KEY, F.col("a.country").alias("access_name"), F.col("s.country").alias("supply_name")
    ).where(~F.col("access_name").eqNullSafe(F.col("supply_name")))


def name_variants_per_code(df: DataFrame) -> DataFrame:
    """Codes spelled with two or more distinct non-NULL names, with the sorted names."""
    names = df.where(F.col("country").isNotNull()).select("code", "country").distinct()
    return (
        names.groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("country")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def unmatched_pairs(access: DataFrame, supply: DataFrame) -> DataFrame:
    """``(code, year)`` pairs present in only one table, with ``only_in``.

    One aggregate over the tagged union of both key sets; partial aggregation
    reduces each side to distinct keys before the shuffle.
    """
    tagged = access.select(*KEY, F.lit(True).alias("a"), F.lit(False).alias("s")).unionByName(
        supply.select(*KEY, F.lit(False).alias("a"), F.lit(True).alias("s"))
    )
    flags = tagged.groupBy(*KEY).agg(F.max("a").alias("in_a"), F.max("s").alias("in_s"))
    return flags.where(F.col("in_a") != F.col("in_s")).select(
        *KEY, F.when(F.col("in_a"), F.lit("access")).otherwise(F.lit("supply")).alias("only_in")
    )


def access_supply_join(access: DataFrame, supply: DataFrame) -> DataFrame:
    """Access and supply measures of the same ``(code, year)`` in one wide row.

    An inner equi-join on the near-unique key; repeated rows multiply.
    """
    a = access.withColumnRenamed("country", "access_country")
    s = supply.withColumnRenamed("country", "supply_country")
    joined = a.join(s, KEY)
    measures_a = [c for c in access.columns if c not in ("code", "country", "year")]
    measures_s = [c for c in supply.columns if c not in ("code", "country", "year")]
    return joined.select(*KEY, "access_country", "supply_country", *measures_a, *measures_s)


# Rules of the typed access table, in report order.
ACCESS_RULES = ["null_code", "null_country", "null_year", "repeated_key", "out_of_range"]


def validate_access_table(df: DataFrame, shares: list[str], low: int = 0, high: int = 100) -> DataFrame:
    """One row per rule with its number of violating rows and whether it passed.

    Rules: NULL code, country or year; rows beyond the first of each
    ``(code, year)``; any share outside ``low..high``.
    """
    outside = F.lit(False)
    for s in shares:
        outside = outside | F.coalesce((F.col(s) < low) | (F.col(s) > high), F.lit(False))
    per_key = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("code").isNull()).alias("null_code"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(outside).alias("out_of_range"),
    )
    totals = per_key.agg(
        F.sum("null_code").alias("null_code"),
        F.sum("null_country").alias("null_country"),
        F.sum("null_year").alias("null_year"),
        F.sum(F.col("n") - 1).alias("repeated_key"),
        F.sum("out_of_range").alias("out_of_range"),
    )
    long = stack_blocks(totals, [], {r: [F.coalesce(F.col(r), F.lit(0)).cast("long")] for r in ACCESS_RULES}, ["n_violations"])
    return long.select(F.col("label").alias("rule"), "n_violations", (F.col("n_violations") == 0).alias("passed"))


class TableRejected(ValueError):
    """Raised when a table fails one of its declared rules."""


def require_valid(report: DataFrame) -> DataFrame:
    """Fail when any rule of a validation report has violations; else return it.

    Only the (at most a few) failing rule rows reach the driver.
    """
    failed = report.where(~F.col("passed")).select("rule", "n_violations").collect()
    if failed:
        detail = ", ".join(f"{r['rule']}={r['n_violations']}" for r in failed)
        raise TableRejected(f"table rejected: {detail}")
    return report
