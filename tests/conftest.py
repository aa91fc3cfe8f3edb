"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from keyflow.session import create_session

TABLES = ("electronic_order_log", "appliance_order_log", "user_log", "order_text_log",
          "order_wire_log", "schema_registry", "committed_offsets", "stream_batches")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = create_session("local[8]", "keyflow-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)) / datetime.timedelta(microseconds=1))
    if isinstance(v, datetime.date):
        return (v - datetime.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for c in columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
            pdf = pdf.assign(**{c: [None if pd.isna(x) else int(pd.Timestamp(x).value // 1000) for x in s]})
    for row in pdf.itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in row))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-6) -> None:
    """Multiset equality of two frames on the expected columns; doubles within tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(normalise(actual, columns), key=_sort_key)
    e = sorted(normalise(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, columns):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), \
                    f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"


def compare_with_sql(df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Run a job's DataFrame and its SQL statement over the same tables and compare; returns rows."""
    expected = duck(data_dir).sql(sql).df()
    actual = df.toPandas()
    assert_same_rows(actual, expected, rel=rel)
    return len(expected)
