"""Schemas and column groups of the indicator tables.

An indicator table holds one row per reporting area and year with whole-number
percentage measures that may be missing.  Two tables exist: *access* (service
levels) and *supply* (supply quality).  Both also arrive as raw delivered CSV
files, kept one row per physical line in a *line table*.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the tables as stored under a tables folder.
ACCESS_TABLE = "access_levels"
SUPPLY_TABLE = "supply_levels"
ACCESS_LINES_TABLE = "access_lines"
SUPPLY_LINES_TABLE = "supply_lines"

# The text that marks a missing value in delivered files.
MISSING_MARK = "-"

# Percentage measures of each table, in column order.
ACCESS_SHARES = ["basic", "limited", "unimproved", "surface"]
ACCESS_MEASURES = ACCESS_SHARES + ["basic_rate_change"]
SUPPLY_MEASURES = [
    "safely_managed",
    "access_on_premises",
    "available_when_needed",
    "free_from_contamination",
    "piped",
    "nonpiped",
]

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("basic", T.IntegerType()),
        T.StructField("limited", T.IntegerType()),
        T.StructField("unimproved", T.IntegerType()),
        T.StructField("surface", T.IntegerType()),
        T.StructField("basic_rate_change", T.DoubleType()),
    ]
)

SUPPLY_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(m, T.IntegerType()) for m in SUPPLY_MEASURES]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

ACCESS_COLUMNS = ACCESS_SCHEMA.fieldNames()
SUPPLY_COLUMNS = SUPPLY_SCHEMA.fieldNames()

