from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tessera.session import build_session

TABLES = ("weather_lines", "sellers", "products", "product_sales", "inbound_messages", "result_sends", "events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session(master="local[8]", app_name="tessera-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    try:
        configured = session.sparkContext.getConf().get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if not configured:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    yield session


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="tessera-test-")


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return ("v", v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, tuple):
        return ("t", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("v", v)


def _key(row):
    return tuple(repr(x) for x in row)


def _close(a, b, rel):
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == b[0] and a[0] in ("l", "t", "d") and len(a[1]) == len(b[1]):
        return all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    return False


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9, ordered=False):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
