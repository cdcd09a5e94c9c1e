"""Configuration-driven selection and routing against brute-force Python."""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.functions.instants import EPOCH
from tidemark.plans import config as cfg

UTC = timezone.utc

# made-up configuration rows: name, frequency, last processed (None = never), active
CONFIG = [
    ("hourly_due", "hourly", datetime(2024, 5, 31, 22, 0, tzinfo=UTC), True),
    ("hourly_not", "HOURLY ", datetime(2024, 5, 31, 23, 30, tzinfo=UTC), True),
    ("daily_edge", "daily", datetime(2024, 5, 31, 0, 0, tzinfo=UTC), True),
    ("weekly_mixed", " Weekly", datetime(2024, 5, 20, tzinfo=UTC), True),
    ("monthly_clamp", "monthly", datetime(2024, 1, 31, 12, 0, tzinfo=UTC), True),
    ("monthly_not", "monthly", datetime(2024, 5, 15, tzinfo=UTC), True),
    ("never", "daily", None, True),
    ("unknown_never", "fortnightly", None, True),
    ("unknown_ran", "fortnightly", datetime(2020, 1, 1, tzinfo=UTC), True),
    ("inactive", "hourly", None, False),
    ("null_active", "hourly", None, None),
]
AS_OF = datetime(2024, 6, 1, tzinfo=UTC)


def _next_due(freq, last):
    f = (freq or "").strip().lower()
    if last is None or f not in ("hourly", "daily", "weekly", "monthly"):
        return None
    if f == "monthly":
        y, m = (last.year + 1, 1) if last.month == 12 else (last.year, last.month + 1)
        return last.replace(year=y, month=m, day=min(last.day, calendar.monthrange(y, m)[1]))
    return last + {"hourly": timedelta(hours=1), "daily": timedelta(days=1), "weekly": timedelta(days=7)}[f]


def _frame(spark):
    rows = [
        (n, f, None if t is None else int((t - EPOCH).total_seconds()), a, "finance", n if n != "never" else "shared")
        for n, f, t, a in CONFIG
    ]
    return spark.createDataFrame(
        rows, "entity_name string, refresh_frequency string, s long, is_active boolean, target_schema string, target_table string"
    ).withColumn("last_processed_timestamp", F.timestamp_seconds("s"))


def test_due_entities_match_brute_force(spark):
    got = {r.entity_name: r.next_due for r in cfg.due_entities(_frame(spark), AS_OF).collect()}
    expected = {}
    for name, freq, last, active in CONFIG:
        if not active:
            continue
        nd = _next_due(freq, last)
        if last is None or (nd is not None and nd <= AS_OF):
            expected[name] = None if nd is None else nd.replace(tzinfo=None)
    assert got == expected
    assert got["monthly_clamp"] == datetime(2024, 2, 29, 12, 0)


def test_target_routing_flags_shared_paths(spark):
    config = _frame(spark).withColumn(
        "target_table", F.when(F.col("entity_name") == "daily_edge", F.lit("shared")).otherwise(F.col("target_table"))
    )
    got = {r.entity_name: (r.target_path, r.target_shared) for r in cfg.target_routing(config).collect()}
    assert got["never"] == ("<silver>/finance/shared", True)
    assert got["daily_edge"] == ("<silver>/finance/shared", True)
    assert got["hourly_due"] == ("<silver>/finance/hourly_due", False)
