"""Every job with expected SQL returns what the SQL returns, on DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from wellspring.plans import deliveries, indicators
from wellspring.plans.sql import available, expected_sql

TABLES = ["access_levels", "supply_levels", "access_lines", "supply_lines"]


def _job(name):
    return getattr(indicators, name, None) or getattr(deliveries, name)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_expected_sql(spark, folder, name):
    path = data_dir(folder)
    df = _job(name)(spark, path)
    rel = _duck(path).sql(expected_sql(name))
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())
