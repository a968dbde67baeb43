"""Estimates of safely managed water: close to what is reported, and made without it."""

import statistics

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wellspring.operators.areas import estimate_safe_water
from wellspring.sources import tables as T


def test_estimates_are_close_and_ignore_the_own_figure(spark):
    access, supply = T.access_levels(spark, data_dir("sf0.01")), T.supply_levels(spark, data_dir("sf0.01"))
    rows = {(r["code"], r["year"]): r for r in estimate_safe_water(access, supply).collect()}
    assert len(rows) == supply.select("code", "year").distinct().count()
    assert all(0 <= r["estimate"] <= 100 for r in rows.values())
    reported = [r for r in rows.values() if r["reported"] is not None]
    middle = statistics.median(r["reported"] for r in reported)
    error, plain = (statistics.mean(abs(r["reported"] - x(r)) for r in reported) for x in (lambda r: r["estimate"], lambda r: middle))
    assert error <= plain / 2

    one = reported[7]
    own = (F.col("code") == one["code"]) & (F.col("year") == one["year"])
    for changed in (F.lit(None), F.lit(3)):
        other = estimate_safe_water(access, supply.withColumn("safely_managed", F.when(own, changed).otherwise(F.col("safely_managed"))))
        assert abs(other.where(own).first()["estimate"] - one["estimate"]) < 1e-9


def test_nothing_reported(spark):
    supply = spark.createDataFrame([("A", 2000, None, None, None, None)], "code string, year int, safely_managed int, access_on_premises int, available_when_needed int, free_from_contamination int")
    access = spark.createDataFrame([], "code string, year int, basic int")
    assert [tuple(r) for r in estimate_safe_water(access, supply).collect()] == [("A", 2000, None, 50.0)]
