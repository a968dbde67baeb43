"""The two end-to-end report programs: access coverage and supply quality.

Each program ingests the delivered files once (a written table cuts the
lineage, so every section reads typed Parquet rather than re-parsing text),
then derives its sections as DataFrames and writes the report tables; the
supplies program exposes its whole-table sections as views instead.
Small sections (counts, years, per-year coverage, extremes) can also be
collected for display with ``summary()``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import aggregates as agg
from wellspring.operators import groups, ranking, selection
from wellspring.plans.deliveries import ingest_lines
from wellspring.session import work_dir
from wellspring.sources import tables as T



@dataclass
class AccessReport:
    """Sections of the access report over typed access rows."""

    rows: DataFrame

    @property
    def per_year(self) -> DataFrame:
        """Rows, restricted and full counts per year, from one aggregate."""
        return self.rows.groupBy("year").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("basic") < agg.FULL).alias("n_restricted"),
            F.count_if(F.col("basic") == agg.FULL).alias("n_full"),
        )

    @property
    def row_count(self) -> DataFrame:
        return agg.row_count(self.rows)

    @property
    def years(self) -> DataFrame:
        return agg.distinct_years(self.rows)

    @property
    def coverage(self) -> DataFrame:
        return agg.coverage_by_year(self.rows).orderBy("year")

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write every section under ``folder``.

        The per-year counts are written first; total rows and the years are
        derived from that small table rather than from another scan.
        """
        per_year_path = os.path.join(folder, "per_year")
        self.per_year.write.mode("errorifexists").parquet(per_year_path)
        per_year = spark.read.parquet(per_year_path)
        write_sections(
            {
                "row_count": per_year.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows")),
                "years": per_year.select("year").orderBy("year"),
                "coverage": per_year.select("year", "n_restricted", "n_full").orderBy("year"),
                "extremes": self.extremes,
                "movement": self.movement,
            },
            folder,
        )

    @property
    def extremes(self) -> DataFrame:
        return groups.extremes_report(self.rows).orderBy("year", "extreme")

    @property
    def movement(self) -> DataFrame:
        """Names that left the lowest and the highest group between the two first years."""
        return groups.movement_report(self.rows)

    def sections(self) -> dict[str, DataFrame]:
        return {
            "row_count": self.row_count,
            "years": self.years,
            "coverage": self.coverage,
            "extremes": self.extremes,
            "movement": self.movement,
        }

    def summary(self) -> dict:
        """The small sections, collected: total rows, years and coverage, and the
        extreme levels without their lists of names."""
        return {
            "rows": self.row_count.first()["n_rows"],
            "years": [r["year"] for r in self.years.collect()],
            "coverage": [r.asDict() for r in self.coverage.collect()],
            "extremes": [r.asDict() for r in self.extremes.select([c for c, kind in self.extremes.dtypes if not kind.startswith("array")]).collect()],
        }


@dataclass
class SuppliesReport:
    """Sections of the supplies report over typed supply rows."""

    spark: SparkSession
    rows: DataFrame
    year: int = 2000

    @property
    def ranking(self) -> DataFrame:
        """The year's on-premises levels by level, then country."""
        return ranking.premises_ranking(self.rows, self.year)

    @property
    def histogram(self) -> DataFrame:
        """Rows per on-premises level of the ranking, highest level first."""
        return agg.level_histogram_counts(self.ranking)

    @property
    def typed(self) -> DataFrame:
        """The zero-filled typed projection."""
        return selection.supplies_typed(self.rows)

    @property
    def distribution(self) -> DataFrame:
        """Piped and non-piped shares through SQL over a registered view."""
        return selection.distribution_sql(self.spark, self.rows, "water_supplies")

    def sections(self) -> dict[str, DataFrame]:
        return {
            "ranking": self.ranking,
            "histogram": self.histogram,
            "typed": self.typed,
            "distribution": self.distribution,
        }

    def write(self, folder: str, view_prefix: str = "supplies_") -> None:
        """Write the ranking and the histogram under ``folder``; expose the typed
        projection and the distribution as temporary views.

        The two views cover the whole table, so they stay lazy instead of
        being copied: ``<prefix>typed`` and ``<prefix>distribution``.
        """
        write_sections({"ranking": self.ranking, "histogram": self.histogram}, folder)
        self.typed.createOrReplaceTempView(f"{view_prefix}typed")
        self.distribution.createOrReplaceTempView(f"{view_prefix}distribution")

    def summary(self, n: int = 20) -> dict:
        """The first ``n`` ranked rows and the whole histogram, collected."""
        return {
            "first_ranked": [r.asDict() for r in self.ranking.limit(n).collect()],
            "histogram": [r.asDict() for r in self.histogram.collect()],
        }


def write_sections(sections: dict[str, DataFrame], folder: str) -> None:
    """Write every section of a report as its own Parquet table under ``folder``."""
    for name, df in sections.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))


def access_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the access program end to end and return who left the extreme groups."""
    folder = work_dir(spark, "access-report")
    ingest = ingest_lines(spark, T.access_lines(spark, tables_dir), "access", os.path.join(folder, "lines"))
    report = AccessReport(ingest.typed(spark).drop("line_id"))
    report.write(spark, os.path.join(folder, "report"))
    # The written section, not a second computation over the typed rows.
    return spark.read.parquet(os.path.join(folder, "report", "movement"))


def supplies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the supplies program end to end and return the on-premises histogram for 2000."""
    folder = work_dir(spark, "supplies-report")
    ingest = ingest_lines(spark, T.supply_lines(spark, tables_dir), "supply", os.path.join(folder, "lines"))
    report = SuppliesReport(spark, ingest.typed(spark).drop("line_id"))
    report.write(os.path.join(folder, "report"))
    # The written histogram (one row per level), in its report order.
    histogram = spark.read.parquet(os.path.join(folder, "report", "histogram"))
    return histogram.orderBy(F.desc("access_on_premises"))
