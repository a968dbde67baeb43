"""Calendar months of arrival are UTC months whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspring.functions.time import utc_month_start


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_month_start_ignores_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        utc = dt.timezone.utc
        instants = [
            dt.datetime(2016, 1, 31, 23, 30, tzinfo=utc),
            dt.datetime(2016, 2, 1, 0, 30, tzinfo=utc),
            dt.datetime(2016, 3, 1, 0, 0, tzinfo=utc),
        ]
        df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
        got = [
            r["m"]
            for r in df.select(utc_month_start(F.col("t"), zone).alias("m"))
            .select(F.date_format(F.to_utc_timestamp("m", zone), "yyyy-MM-dd HH:mm").alias("m"))
            .collect()
        ]
        assert got == ["2016-01-01 00:00", "2016-02-01 00:00", "2016-03-01 00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
