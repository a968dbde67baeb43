"""wellspring: indicator-table analytics on Apache Spark.

Loads delivered CSV files of per-area, per-year percentage indicators (such as
drinking-water service coverage) into typed tables, and computes coverage
counts, rankings, frequency tables, tie groups at the extremes, movement
between years and data-quality reports as lazy DataFrame and SQL jobs.
"""

__version__ = "0.1.0"
