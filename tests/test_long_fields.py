"""Very long fields, repeated years and repeated table writes."""

from pyspark.sql import functions as F

from wellspring.operators.change import trend_per_area
from wellspring.plans.deliveries import write_partitioned_by_year
from wellspring.sources.lines import classify_access_lines

LINE = "line_id long, file_name string, line_no int, received_at timestamp, line string"


def test_long_quoted_fields_are_read_or_quarantined(spark):
    long_name = 'x"",' * 50_000
    lines = [
        f'AAA,"{long_name}",2015,1,2,3,4,0.5',
        f'AAA,"{long_name},2015,1,2,3,4,0.5',
        "," * 100_000,
    ]
    rows = spark.createDataFrame([(i, "f.csv", i + 2, None, line) for i, line in enumerate(lines)], LINE)
    read = {r["line_id"]: r for r in classify_access_lines(rows).collect()}
    assert [read[i]["status"] for i in range(3)] == ["good", "bad", "bad"]
    assert read[0]["country"] == 'x",' * 50_000
    assert read[1]["reason"] == "broken quoting"


def test_repeats_of_one_year_have_no_trend(spark):
    repeats = spark.range(0, 22, 1, 2).select(
        F.lit("AAA").alias("code"), F.lit(2007).alias("year"), F.col("id").cast("int").alias("basic"), F.lit(0.1).alias("basic_rate_change")
    )
    assert trend_per_area(repeats).count() == 0


def test_a_later_write_leaves_earlier_results_alone(spark):
    rows = spark.createDataFrame([("a", 2000), ("b", 2001)], "code string, year int")
    first = write_partitioned_by_year(rows, "levels_written_twice")
    write_partitioned_by_year(rows.limit(1), "levels_written_twice")
    assert first.count() == 2
    assert spark.table("levels_written_twice").count() == 1
