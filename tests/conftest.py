"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ["order_export", "consumption_export", "delivery_export", "packing_export",
               "stock_export", "outlet_directory", "material_category", "material_unit"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="outletlens-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("outletlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="outletlens-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """The Spark result and the SQL result hold the same rows (as a multiset)."""
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    expected = rows_of(tuple(r[i] for i in idx) for r in exp_raw)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    for a, b in zip(got, expected):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
