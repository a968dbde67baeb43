"""Batch jobs over delivered CSV files kept as line tables.

* :func:`ingest_lines` parses every line once, writes the classified lines
  partitioned by status (good rows form the typed table, bad lines the
  quarantine) and reports the counts;
* :func:`read_csv_lines` is the lazy reader with optional strict validation;
* :func:`delivery_audit`, :func:`monthly_arrivals`, :func:`malformed` and
  :func:`late_arrivals` describe the deliveries;
* :func:`latest_values` keeps one current row per ``(code, year)``, the most
  recently received line winning; :func:`write_current_table` and
  :func:`write_partitioned_by_year` store tables for later jobs.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.functions.time import utc_month_start
from wellspring.operators.joins import broadcast_if_small
from wellspring.schemas import ACCESS_COLUMNS, ACCESS_MEASURES, SUPPLY_MEASURES
from wellspring.session import checkpoint_root, work_dir
from wellspring.sources import lines as L
from wellspring.sources import tables as T

log = logging.getLogger(__name__)

# Order in which deliveries win: later arrival, then greater file name, then
# greater line number.
ARRIVAL_ORDER = ["received_at", "file_name", "line_no"]


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest wrote its output, and how many lines of each status it saw."""

    path: str
    source: str
    counts: dict[str, int]
    schema: StructType

    def typed(self, spark: SparkSession, *extra: str) -> DataFrame:
        """The typed table: ``line_id``, the typed columns and any ``extra`` ones of every good line."""
        return L.good_rows(self._read(spark, L.GOOD), self.source, *extra)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Bad lines with file name, line number and reason."""
        return L.bad_lines(self._read(spark, L.BAD), self.source)

    def _read(self, spark: SparkSession, status: str) -> DataFrame:
        # Partition pruning keeps the read to the one status folder.
        return spark.read.schema(self.schema).parquet(self.path).where(F.col("status") == status)


def ingest_lines(spark: SparkSession, lines: DataFrame, source: str, out_dir: str) -> IngestResult:
    """Parse every delivered line of ``source`` once and write the classified lines.

    Output: Parquet under ``out_dir`` partitioned by ``status``; the ``good``
    partition is the typed table and ``bad`` the quarantine.  Bad lines never
    stop the job.  The counts are read back from the written table.
    """
    # The raw text is kept only where it is needed: on quarantined lines.
    classified = L.classify_lines(lines, source).withColumn(
        "line", F.when(F.col("status") == L.BAD, F.col("line"))
    )
    classified.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    counts = {
        r["status"]: r["count"]
        for r in spark.read.schema(classified.schema).parquet(out_dir).groupBy("status").count().collect()
    }
    return IngestResult(out_dir, source, counts, classified.schema)


def read_csv_lines(lines: DataFrame, source: str, validate: bool = False, keep_quotes: bool = False) -> DataFrame:
    """Typed rows (without ``line_id``) of the good lines of delivered files.

    With ``validate`` the read fails instead, naming a bad line, when any bad
    line or a NULL code, country or year occurs.  ``keep_quotes`` splits on
    every comma and keeps quote characters, as a plain comma split does.
    """
    classified = L.classify_lines(lines, source, keep_quotes)
    rows = L.good_rows(classified, source).drop("line_id")
    if validate:
        first_bad = (
            classified.where(F.col("status") == L.BAD)
            .orderBy(*ARRIVAL_ORDER)
            .select("file_name", "line_no", "reason")
            .limit(1)
            .collect()
        )
        if first_bad:
            b = first_bad[0]
            raise ValueError(f"bad line {b['file_name']}:{b['line_no']}: {b['reason']}")
    return rows


def malformed(access_lines: DataFrame, supply_lines: DataFrame) -> DataFrame:
    """Every bad line of both kinds of delivery: the quarantine of both ingests."""
    return L.bad_lines(L.classify_access_lines(access_lines), "access").unionByName(
        L.bad_lines(L.classify_supply_lines(supply_lines), "supply")
    )


def _classified_both(access_lines: DataFrame, supply_lines: DataFrame) -> DataFrame:
    cols = ["file_name", "received_at", "status", "year"]
    return (
        L.classify_access_lines(access_lines)
        .select(F.lit("access").alias("source"), *cols)
        .unionByName(L.classify_supply_lines(supply_lines).select(F.lit("supply").alias("source"), *cols))
    )


def delivery_audit(access_lines: DataFrame, supply_lines: DataFrame) -> DataFrame:
    """One row per delivered file: arrival, lines, good rows, bad lines, years covered."""
    good = F.col("status") == L.GOOD
    return _classified_both(access_lines, supply_lines).groupBy("source", "file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.count_if(F.col("status") == L.BAD).alias("n_bad"),
        F.min(F.when(good, F.col("year"))).alias("min_year"),
        F.max(F.when(good, F.col("year"))).alias("max_year"),
    )


def monthly_arrivals(access_lines: DataFrame, supply_lines: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Files, lines, good and bad lines per source and calendar month (UTC) of arrival."""
    classified = _classified_both(access_lines, supply_lines)
    return (
        classified.groupBy("source", utc_month_start(F.col("received_at"), session_time_zone).alias("month_start"))
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("status") == L.GOOD).alias("n_good"),
            F.count_if(F.col("status") == L.BAD).alias("n_bad"),
        )
    )


def newest_year_before(per_instant: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """For each arrival instant, the newest year delivered at any strictly earlier instant.

    ``per_instant`` has one row per arrival instant: ``received_at`` and
    ``instant_max`` (the newest year delivered then).  The running maximum is
    computed in two levels, so no task sees more than one month of arrivals:
    a window over the (few) months gives the maximum of all earlier months,
    and a window partitioned by month the maximum of earlier instants within
    the month.  Returns ``received_at, max_year_before`` (NULL when nothing
    arrived earlier).
    """
    month = utc_month_start(F.col("received_at"), session_time_zone)
    per_instant = per_instant.withColumn("month", month)
    per_month = per_instant.groupBy("month").agg(F.max("instant_max").alias("month_max"))
    earlier_months = per_month.select(
        "month",
        F.max("month_max").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("before_month"),
    )
    within = per_instant.select(
        "received_at",
        "month",
        F.max("instant_max")
        .over(Window.partitionBy("month").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_in_month"),
    )
    return within.join(earlier_months, "month").select(
        "received_at", F.greatest("before_in_month", "before_month").alias("max_year_before")
    )


def flag_late_lines(good: DataFrame, before: DataFrame, min_lag: int) -> DataFrame:
    """Good lines whose year is ``min_lag`` or more below ``max_year_before`` of their instant.

    ``before`` has one row per arrival instant: it is broadcast when its size
    allows, so the lines (of which one delivery may hold very many) are never
    shuffled.  ``before`` is written to the checkpoint folder first, so it is
    computed once for the size check and the join.
    """
    return (
        good.join(broadcast_if_small(before, materialize=True), "received_at")
        .where(F.col("year") <= F.col("max_year_before") - min_lag)
        .select("line_id", "file_name", "received_at", "year", "max_year_before")
    )


def late_arrivals(
    access_lines: DataFrame, min_lag: int = 5, session_time_zone: str = "UTC"
) -> DataFrame:
    """Good access lines whose year is ``min_lag`` or more below the newest year
    already delivered in files with a strictly earlier arrival.
    """
    checkpoint_root(access_lines.sparkSession)
    # The narrow good lines feed both the per-instant maxima and the final
    # check; writing them once to the checkpoint folder parses the text once.
    good = L.good_rows(L.classify_access_lines(access_lines), "access", "file_name", "received_at")
    good = good.select("line_id", "file_name", "received_at", "year").checkpoint(eager=True)
    per_instant = good.groupBy("received_at").agg(F.max("year").alias("instant_max"))
    return flag_late_lines(good, newest_year_before(per_instant, session_time_zone), min_lag)


def latest_values(lines: DataFrame, source: str) -> DataFrame:
    """One current row per ``(code, year)``: the good line received last wins.

    Ties on arrival go to the greater file name, then the greater line
    number.  A later line replaces every value of an earlier one, NULLs
    included.  The winner is picked with a ``max`` over an ordering struct,
    which combines map-side, so only one candidate per key and task is shuffled.
    """
    measures = ACCESS_MEASURES if source == "access" else SUPPLY_MEASURES
    good = L.good_rows(L.classify_lines(lines, source), source, *ARRIVAL_ORDER)
    return latest_per_key(good, measures)


def latest_per_key(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Per ``(code, year)`` the row with the greatest arrival order (see :data:`ARRIVAL_ORDER`)."""
    best = F.max(F.struct(*ARRIVAL_ORDER, "line_id", *measures)).alias("w")
    return rows.groupBy("code", "year").agg(best).select(
        "code", "year", *[F.col(f"w.{m}").alias(m) for m in measures], F.col("w.line_id").alias("line_id")
    )


def version_history(lines: DataFrame) -> DataFrame:
    """Every version of each area's yearly access figures, with the time it held.

    A delivery starts a new version where a measure differs from the delivery before it, so
    a value that comes back is a version of its own. ``valid_to`` is NULL for current ones.
    Repeated lines are folded to one row per arrival before the history of a ``(code, year)``
    is put in order, so that window holds no more rows than there were deliveries.
    """
    good = L.good_rows(L.classify_access_lines(lines), "access", *ARRIVAL_ORDER)
    last = F.max(F.struct("file_name", "line_no", "line_id", F.struct(*ACCESS_MEASURES).alias("values")))["values"]
    arrivals = good.groupBy("code", "year", "received_at").agg(last.alias("values"))
    history = Window.partitionBy("code", "year").orderBy("received_at")
    before = F.lag(F.struct("values")).over(history)
    versions = arrivals.withColumn("before", before).where(~F.struct("values").eqNullSafe(F.col("before")))
    return versions.select("code", "year", "values.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(history).alias("valid_to"))


def as_known_at(history: DataFrame, instant: datetime) -> DataFrame:
    """The figures of :func:`version_history` that were current at ``instant``."""
    held = (F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant)))
    return history.where(held).drop("valid_from", "valid_to")


def current_indicators(access: DataFrame, supply: DataFrame) -> DataFrame:
    """One row per ``(code, year)`` of either source, with the measures received last.

    Takes good rows with their arrival (:data:`ARRIVAL_ORDER`). The name is the supply
    line's where there is one. Both sides are aggregated by the key that joins them, so the
    join needs no shuffle of its own.
    """
    a = latest_per_key(access, ["country", *ACCESS_MEASURES]).withColumnsRenamed({"line_id": "access_line_id", "country": "access_country"})
    s = latest_per_key(supply, ["country", *SUPPLY_MEASURES]).withColumnsRenamed({"line_id": "supply_line_id", "country": "supply_country"})
    country = F.when(F.col("supply_line_id").isNotNull(), F.col("supply_country")).otherwise(F.col("access_country"))
    joined = a.join(s, ["code", "year"], "full")
    return joined.select("code", "year", country.alias("country"), *ACCESS_MEASURES, *SUPPLY_MEASURES, "access_line_id", "supply_line_id")


def publish_indicators(access_lines: DataFrame, supply_lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Publish the latest measures of all deliveries as ``table`` and bad lines as ``quarantine``.

    Each line is parsed once. The names change hands when both tables are written, so a run
    that fails leaves the earlier ones readable. Returns the published table.
    """
    spark = access_lines.sparkSession
    access = ingest_lines(spark, access_lines, "access", work_dir(spark, "access-ingest"))
    supply = ingest_lines(spark, supply_lines, "supply", work_dir(spark, "supply-ingest"))
    current = current_indicators(access.typed(spark, *ARRIVAL_ORDER), supply.typed(spark, *ARRIVAL_ORDER))
    publish(access.quarantine(spark).unionByName(supply.quarantine(spark)).write, spark, quarantine)
    return write_current_table(current, table)


def release_changes(access_lines: DataFrame, supply_lines: DataFrame, old: datetime, new: datetime) -> DataFrame:
    """Every figure that differs between two releases: ``code, year, measure, old_value, new_value``.

    A release has, per ``(code, year)``, the line received last before its instant. Both are
    found in one pass, as two maxima over the same rows.
    """
    changes = []
    for lines, source in ((access_lines, "access"), (supply_lines, "supply")):
        measures = ACCESS_MEASURES if source == "access" else SUPPLY_MEASURES
        good = L.good_rows(L.classify_lines(lines, source), source, *ARRIVAL_ORDER).where(F.col("received_at") < F.lit(new))
        row = F.struct(*ARRIVAL_ORDER, "line_id", *measures)
        releases = good.groupBy("code", "year").agg(
            F.max(F.when(F.col("received_at") < F.lit(old), row)).alias("before"), F.max(row).alias("after")
        )
        pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"before.{m}").cast("double").alias("old_value"), F.col(f"after.{m}").cast("double").alias("new_value")) for m in measures]
        changes.append(releases.select("code", "year", F.inline(F.array(*pairs))))
    return changes[0].union(changes[1]).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def publish(writer: DataFrameWriter, spark: SparkSession, table: str) -> DataFrame:
    """Write a table under a name of its own, then let the view ``table`` show it.

    Readers find a complete table at any time: until the write has ended the view shows the
    table that it had, and then one change of the catalog turns it to the new one. Earlier
    tables stay, so rows that were read from them remain readable. A name that belongs to a
    table rather than to a view is refused, never replaced.
    """
    current = spark.catalog.tableExists(table)
    if current and spark.catalog.getTable(table).tableType != "VIEW":
        raise ValueError(f"{table} is a table, and publishing replaces views only")
    fresh = f"{table.rstrip('`')}_{uuid.uuid4().hex}" + ("`" if table.endswith("`") else "")
    writer.option("path", work_dir(spark, "table")).saveAsTable(fresh)
    spark.sql(f"{'ALTER' if current else 'CREATE'} VIEW {table} AS SELECT * FROM {fresh}")
    return spark.table(table)


def write_current_table(df: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Write a keyed current table, bucketed and sorted by ``(code, year)``.

    Bucketing lets later joins and lookups on the key skip the shuffle.
    Hash-partitioning by the key into as many partitions as buckets first
    makes each task write exactly one bucket file.  ``buckets`` defaults to
    the session's shuffle partitions, which a cluster sizes for its data.
    Rerunning replaces the table.
    """
    if buckets is None:
        setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
        buckets = int(setting) if str(setting).isdigit() else 200
    writer = df.repartition(buckets, "code", "year").write.bucketBy(buckets, "code", "year").sortBy("code", "year")
    return publish(writer, df.sparkSession, table)


def write_partitioned_by_year(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a table partitioned by year; rerunning replaces the table.

    Per-year queries on the table read only their year's folder. Rows are brought
    together by year first, large years in several tasks, so files stay few.
    """
    return publish(df.hint("rebalance", "year").write.partitionBy("year"), df.sparkSession, table)


def ensure_database(spark: SparkSession, name: str = "wellspring") -> str:
    """Create (once) a database whose tables live under the shared work folder."""
    if not spark.catalog.databaseExists(name):
        location = os.path.join(work_dir(spark, "warehouse"), f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


# Jobs of (spark, tables_dir) --------------------------------------------------


def ingest_access_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered access file; returns the typed rows with ``line_id``."""
    result = ingest_lines(spark, T.access_lines(spark, tables_dir), "access", work_dir(spark, "access-ingest"))
    log.info("access ingest into %s: %s", result.path, result.counts)
    return result.typed(spark)


def ingest_supply_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivered supply file; returns the typed rows with ``line_id``."""
    result = ingest_lines(spark, T.supply_lines(spark, tables_dir), "supply", work_dir(spark, "supply-ingest"))
    log.info("supply ingest into %s: %s", result.path, result.counts)
    return result.typed(spark)


def read_access_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access rows of every good line of the delivered access files."""
    return read_csv_lines(T.access_lines(spark, tables_dir), "access")


def read_supplies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed supply rows of every good data line of the delivered supply files."""
    return read_csv_lines(T.supply_lines(spark, tables_dir), "supply")


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line, access or supply, that cannot be read as a data row."""
    return malformed(T.access_lines(spark, tables_dir), T.supply_lines(spark, tables_dir))


def delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: arrival, lines, good rows, bad lines and years covered."""
    return delivery_audit(T.access_lines(spark, tables_dir), T.supply_lines(spark, tables_dir))


def monthly_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and calendar month of arrival: files, lines, good and bad lines."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return monthly_arrivals(T.access_lines(spark, tables_dir), T.supply_lines(spark, tables_dir), tz)


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good access lines five or more years older than data already delivered."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return late_arrivals(T.access_lines(spark, tables_dir), 5, tz)


def latest_area_year_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all good access lines into the current table and return it."""
    db = ensure_database(spark)
    table = f"`{db}`.access_current"
    return write_current_table(latest_values(T.access_lines(spark, tables_dir), "access"), table)


def write_levels_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed access table partitioned by year and read it back."""
    db = ensure_database(spark)
    table = f"`{db}`.access_levels_by_year"
    return write_partitioned_by_year(T.access_levels(spark, tables_dir), table).select(*ACCESS_COLUMNS)


def area_year_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each area's yearly access figures, with the time it held."""
    return version_history(T.access_lines(spark, tables_dir))


def publish_current_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each area and year once, with its latest measures of both sources."""
    db = ensure_database(spark)
    lines = T.access_lines(spark, tables_dir), T.supply_lines(spark, tables_dir)
    return publish_indicators(*lines, f"`{db}`.current_indicators", f"`{db}`.indicator_quarantine")


def release_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure added, revised or withdrawn between the releases of 2022 and 2023."""
    releases = datetime(2022, 1, 1, tzinfo=timezone.utc), datetime(2023, 1, 1, tzinfo=timezone.utc)
    return release_changes(T.access_lines(spark, tables_dir), T.supply_lines(spark, tables_dir), *releases)
