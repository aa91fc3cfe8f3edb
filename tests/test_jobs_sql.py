"""Each batch job returns exactly the rows its SQL statement describes (DuckDB over the same tables)."""

from __future__ import annotations

import inspect
import os

import pytest

from tests.conftest import compare_with_sql, data_root
from tests.jobs import job, jobs_with_sql

JOBS = jobs_with_sql()
ORDERED = [(m, n) for m, n in JOBS if "rows_per_chunk" in inspect.signature(job(m, n)[0]).parameters]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_small_tables(spark, small_dir, module, name):
    fn, sql = job(module, name)
    compare_with_sql(fn(spark, small_dir), sql, small_dir, rel=1e-6)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_odd_tables(spark, module, name):
    """Tables with nulls, replayed rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fn, sql = job(module, name)
    compare_with_sql(fn(spark, odd), sql, odd, rel=1e-6)


@pytest.mark.parametrize("module,name", ORDERED, ids=[n for _, n in ORDERED])
def test_tiny_chunks(spark, small_dir, module, name):
    """Ordered scans cut into many chunks still give the same rows (carries across chunks)."""
    fn, sql = job(module, name)
    compare_with_sql(fn(spark, small_dir, rows_per_chunk=7), sql, small_dir, rel=1e-6)
