"""Load the indicator tables, and read or decode delivered CSV files.

Tables are read as Parquet with their declared schema so that Catalyst can
push year filters and column selections into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions import text as tx
from wellspring.schemas import (
    ACCESS_LINES_TABLE,
    ACCESS_TABLE,
    SUPPLY_LINES_TABLE,
    SUPPLY_TABLE,
)
from wellspring.sources import lines as L


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (e.g. ``access_levels``) from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def access_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, ACCESS_TABLE)


def supply_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SUPPLY_TABLE)


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, ACCESS_LINES_TABLE)


def supply_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SUPPLY_LINES_TABLE)


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register the indicator and line tables of a folder as temporary views.

    Views are named after the tables (``access_levels``, ``supply_levels``,
    ``access_lines``, ``supply_lines``), optionally prefixed, so the tables
    can be queried in Spark SQL; reads stay lazy and prune like any scan.
    Tables missing from the folder are skipped.  Returns the view names.
    """
    names = []
    for table in (ACCESS_TABLE, SUPPLY_TABLE, ACCESS_LINES_TABLE, SUPPLY_LINES_TABLE):
        try:
            df = load(spark, tables_dir, table)
        except AnalysisException:
            continue
        view = f"{prefix}{table}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


class InvalidTable(ValueError):
    """Raised by a strict read when a file holds a bad line."""


def _typed_rows(lines: DataFrame, source: str, keep_quotes: bool, validate: bool) -> DataFrame:
    """Typed rows of the good lines of files, by the rules of :mod:`wellspring.sources.lines`."""
    unknown = {"line_id": "long", "line_no": "int", "received_at": "timestamp"}
    placed = lines.select("line", F.col("_metadata.file_path").alias("file_name"), *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()])
    classified = L.classify_lines(placed, source, keep_quotes)
    if validate:
        bad = classified.where(F.col("status") == L.BAD).select("file_name", "reason").first()
        if bad:
            raise InvalidTable(f"bad line in {bad['file_name']}: {bad['reason']}")
    return L.good_rows(classified, source).drop("line_id")


def read_access_csv_files(
    spark: SparkSession, paths: str | list[str], keep_quotes: bool = False, validate: bool = False
) -> DataFrame:
    """Read headerless eight-column access CSV files into typed rows.

    ``-`` is the missing-value marker; bad lines are left out.  With
    ``keep_quotes`` quote characters are kept as part of the text, as a plain
    comma split would.  With ``validate`` a bad line fails the read instead.
    """
    lines = spark.read.text(paths).withColumnRenamed("value", "line")
    return _typed_rows(lines, "access", keep_quotes, validate)


def read_supplies_csv_files(
    spark: SparkSession, paths: str | list[str], keep_quotes: bool = False, validate: bool = False
) -> DataFrame:
    """Read nine-column supply CSV files; each file's first line that isn't empty is its header.

    Columns bind by position, whatever the header says.  ``keep_quotes`` and
    ``validate`` as for :func:`read_access_csv_files`.
    """
    # The CSV reader is used for skipping the headers only: with a separator that text
    # doesn't hold, a record is a whole line. A line that does hold it comes as "other".
    whole = {"header": True, "enforceSchema": True, "sep": "\u0001", "quote": "", "columnNameOfCorruptRecord": "other"}
    records = spark.read.options(**whole).schema("line string, other string").csv(paths)
    return _typed_rows(records.withColumn("line", F.coalesce("other", "line")), "supply", keep_quotes, validate)


def decode_missing(df: DataFrame, int_columns: list[str], double_columns: list[str]) -> DataFrame:
    """Turn text columns using '-' for missing into int and double columns.

    Any other text that is not a number fails the query.
    """
    decoded = {c: tx.text_to_int(F.col(c)) for c in int_columns}
    decoded.update({c: tx.text_to_double(F.col(c)) for c in double_columns})
    return df.withColumns(decoded)
