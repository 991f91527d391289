"""Every job that has a SQL statement of its result returns the same rows as that statement,
on the sample tables and on the odd-rows tables (nulls, repeats, unknown ids)."""

from __future__ import annotations

import inspect

import pytest

from outletlens import jobs
from tests.conftest import assert_same_rows, duck

JOBS_WITH_SQL = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and hasattr(jobs, name.upper() + "_SQL"))


def test_most_jobs_have_sql():
    assert len(JOBS_WITH_SQL) >= 50


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name, which):
    folder = sf_dir if which == "sample" else odd_dir
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(jobs, name.upper() + "_SQL"))
