"""Projections, filters and the SQL view over indicator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.schemas import SUPPLY_MEASURES


def observed_in_year(
    df: DataFrame, measure: str, year: int, *, entity: str = "country", period: str = "year"
) -> DataFrame:
    """One year's rows where ``measure`` is present: ``measure, entity, period``.

    Both predicates reach the Parquet scan as pushed filters.
    """
    return df.where((F.col(period) == year) & F.col(measure).isNotNull()).select(
        measure, entity, period
    )


# The five supply measures kept by the zero-filled typed projection.
TYPED_SUPPLY_MEASURES = SUPPLY_MEASURES[1:]


def supplies_typed(df: DataFrame, fill: int | None = 0) -> DataFrame:
    """Country, year and five supply measures with missing measures set to ``fill``.

    With the default ``fill=0`` a missing value and a true 0 look the same, as
    in record types with primitive integer fields.  ``fill=None`` keeps NULLs.
    Zero-filled rows are meant for display, not as input to other operators.
    """
    projected = df.select("country", "year", *TYPED_SUPPLY_MEASURES)
    if fill is None:
        return projected
    return projected.fillna(fill, subset=TYPED_SUPPLY_MEASURES)


# Piped and non-piped shares wherever both are present, in a stable order.
# The row-unique last sort key only lets the sort split long runs of
# identical rows over several tasks; it does not change the order.
DISTRIBUTION_SQL = """
SELECT country, year, piped, nonpiped
FROM (
  SELECT country, year, piped, nonpiped, monotonically_increasing_id() AS tie
  FROM IDENTIFIER(:view)
  WHERE piped IS NOT NULL AND nonpiped IS NOT NULL
)
ORDER BY country, year, piped, nonpiped, tie
"""


def distribution_sql(spark: SparkSession, df: DataFrame, view_name: str = "water_supplies") -> DataFrame:
    """Register ``df`` as a temporary view and query piped / non-piped shares in SQL.

    The view name is bound as a parameter rather than spliced into the text.
    """
    df.createOrReplaceTempView(view_name)
    return spark.sql(DISTRIBUTION_SQL, args={"view": view_name})


def first_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows of ``df`` in the given order (a top-n, ties cut)."""
    return df.orderBy(*order).limit(n)
