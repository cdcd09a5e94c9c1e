"""Physical plans and load properties: the mark reaches the scan, loading needs no
shuffle, and loading in parts equals loading once."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.tables import read_table
from tidemark.plans.batch import increment, load_incremental
from tidemark.sources import read_entity

UTC = timezone.utc
BASE = datetime(2024, 1, 1, tzinfo=UTC)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_mark_is_pushed_to_the_scan_and_rows_meet_no_shuffle(spark, workdir):
    path = f"{workdir}/ev"
    spark.range(100).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("modified_at")).write.parquet(path)
    plan = _plan(increment(read_entity(spark, path), "modified_at", BASE).select("id"))
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThan(modified_at," in plan
    assert "ReadSchema: struct<id:bigint,modified_at:timestamp>" in plan
    assert "Exchange" not in plan and "Python" not in plan


def _times(offsets):
    return [BASE + timedelta(hours=h) for h in offsets]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    hours=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=25),
    cut=st.integers(min_value=0, max_value=31),
)
def test_loading_in_two_time_ordered_parts_equals_one_load(spark, workdir, hours, cut):
    run = f"{workdir}/{cut}-{len(hours)}-{abs(hash(tuple(hours)))}"
    rows = [(i, int((t - datetime(1970, 1, 1, tzinfo=UTC)).total_seconds())) for i, t in enumerate(_times(hours))]
    df = spark.createDataFrame(rows, "id long, s long").select("id", F.timestamp_seconds("s").alias("modified_at"))
    # equal timestamps stay in the same part
    early = [r for r in rows if r[1] < int((BASE + timedelta(hours=cut) - datetime(1970, 1, 1, tzinfo=UTC)).total_seconds())]
    late = [r for r in rows if r not in early]
    for part in (early, late):
        if part:
            spark.createDataFrame(part, "id long, s long").select(
                "id", F.timestamp_seconds("s").alias("modified_at")
            ).write.mode("append").parquet(f"{run}/raw_split/ev")
        load_incremental(spark, f"{run}/raw_split", f"{run}/silver_split", ["ev"]).collect()
    df.write.parquet(f"{run}/raw_once/ev")
    load_incremental(spark, f"{run}/raw_once", f"{run}/silver_once", ["ev"]).collect()
    once = sorted(r.id for r in read_table(spark, f"{run}/silver_once/ev").collect())
    split = sorted(r.id for r in read_table(spark, f"{run}/silver_split/ev").collect())
    assert once == split == sorted(r[0] for r in rows)
    rerun = load_incremental(spark, f"{run}/raw_once", f"{run}/silver_once", ["ev"]).collect()[0]
    assert rerun.status == "empty"


def _exchanges(plan: str) -> int:
    return plan.count("Arguments: hashpartitioning(")


def test_history_reports_shuffle_once_per_feed(spark, tables_dir):
    from tidemark.reports import history

    state = _plan(history.current_state_snapshot(spark, tables_dir))
    assert _exchanges(state) == 1 and "partial_max_by" in state
    dups = _plan(history.exact_duplicate_report(spark, tables_dir))
    assert _exchanges(dups) == 3 and dups.count("partial_count") == 3


def test_arrival_days_are_broadcast_whatever_the_static_limit(spark, tables_dir):
    from tidemark.plans.arrivals import annotate_arrivals

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(annotate_arrivals(spark.read.parquet(f"{tables_dir}/ledger_entries.parquet")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and _exchanges(plan) == 0
