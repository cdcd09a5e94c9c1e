"""Shared fixtures: one local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "ledger_entries",
    "journal_lines",
    "journal_headers",
    "customer_accounts",
    "landing_files",
    "entity_config",
    "control_state",
    "schema_files",
    "config_changes",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    return str(data_root() / request.param)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        d = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return ("ts", (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, (date, str, int, bool)) or v is None:
        return v
    return v


def spark_bag(df) -> tuple[list[str], Counter]:
    cols = [F.col(f"`{f.name}`") for f in df.schema.fields]
    micros = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    sel = [F.unix_micros(c).alias(f.name) if f.name in micros else c for c, f in zip(cols, df.schema.fields)]
    rows = df.select(*sel).collect()
    out = Counter()
    for r in rows:
        out[tuple(("ts", v) if n in micros and v is not None else _norm(v) for n, v in zip(df.columns, r))] += 1
    return df.columns, out


def duck_bag(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str, ordered_columns: bool = True):
    s_cols, s_rows = spark_bag(df)
    d_cols, d_rows = duck_bag(con, sql)
    if ordered_columns:
        assert s_cols == d_cols
    else:
        assert sorted(s_cols) == sorted(d_cols)
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
