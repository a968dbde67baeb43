"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from wellspring.__main__ import jobs, main


def test_every_batch_job_is_listed():
    names = jobs()
    assert "coverage_by_year" in names and "delivery_audit" in names and "access_report" in names


def test_run_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "coverage")
    assert main(["run", "coverage_by_year", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "n_restricted", "n_full"]
