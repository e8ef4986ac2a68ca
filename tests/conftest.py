"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillstar.session import apply_runtime_conf

PROJECT_TABLES = ("txn_feed", "customer_master", "product_master", "staging_backlog", "till_receipts")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    apply_runtime_conf(session)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def plan_nodes(df):
    """All nodes of the physical plan; call it while adaptive execution is off, as that rewrites plans."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        found.append(node)
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_tuple"):
        return float(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_as_sql(df, sql: str, data_dir: str):
    rows = df.collect()
    columns, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got, want = as_bag(rows), as_bag(expected)
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
