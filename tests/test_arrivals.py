"""The arrival replay against a brute-force loop of daily loads, on generated rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.plans import arrivals
from tidemark.operators import history

UTC = timezone.utc
BASE = datetime(2024, 1, 1, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SENTINEL = datetime(1900, 1, 1, tzinfo=UTC)

# A row: landing day offset, change time (hours after BASE, or NULL, or the 1900 sentinel).
change = st.one_of(st.none(), st.just("sentinel"), st.integers(min_value=-48, max_value=24 * 8))
rows_strategy = st.lists(st.tuples(st.integers(min_value=0, max_value=6), change), min_size=1, max_size=40)


def _instant(c):
    if c is None:
        return None
    if c == "sentinel":
        return SENTINEL
    return BASE + timedelta(hours=c)


def _micros(t):
    return None if t is None else int((t - EPOCH) / timedelta(microseconds=1))


def brute_force(rows):
    """Run the daily load day by day: keep rows strictly later than the stored mark."""
    mark, loaded = EPOCH, []
    for day in sorted({d for d, _ in rows}):
        todays = [(i, _instant(c)) for i, (d, c) in enumerate(rows) if d == day]
        taken = [(i, t) for i, t in todays if t is not None and t > mark]
        loaded += [i for i, _ in taken]
        if taken:
            mark = max(t for _, t in taken)
    return sorted(loaded)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_replay_matches_daily_loads(spark, rows):
    data = [
        (i, _micros(_instant(c)), _micros(BASE + timedelta(days=d, hours=23))) for i, (d, c) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "i long, m long, l long").select(
        "i", F.timestamp_micros("m").alias("modified_at"), F.timestamp_micros("l").alias("landed_at")
    )
    got = sorted(r.i for r in arrivals.annotate_arrivals(df).filter("loads").collect())
    assert got == brute_force(rows)
    skipped = arrivals.skipped_rows(df).count()
    report = arrivals.arrival_report(df).agg(F.sum("rows_loaded"), F.sum("rows_skipped")).collect()[0]
    assert (report[0], report[1]) == (len(got), skipped) and len(got) + skipped == len(rows)


def test_current_state_brute_force(spark):
    # made-up versions: (rec_id, row_version, is_deleted), with a repeated row and a final delete
    versions = [(1, 1, False), (1, 2, False), (1, 2, False), (2, 1, False), (2, 3, True), (3, 5, False)]
    df = spark.createDataFrame(versions, "rec_id long, row_version long, is_deleted boolean")
    got = sorted((r.rec_id, r.row_version) for r in history.current_state(df).collect())
    assert got == [(1, 2), (3, 5)]


def test_repair_rerun_after_a_crash_rebuilds_the_same_batch(spark, workdir):
    import pytest

    from tidemark.operators import control
    from tidemark.operators.tables import read_table

    silver = f"{workdir}/silver"
    # made-up history: version (1, 2) lands late and the daily load skips it
    rows = [(1, 1, 10, 1), (1, 2, 5, 2), (2, 1, 20, 2)]
    df = spark.createDataFrame(rows, "rec_id long, row_version long, m long, d long").select(
        "rec_id",
        "row_version",
        F.timestamp_seconds(F.col("m") * 86400 + 1_704_067_200).alias("modified_at"),
        F.timestamp_seconds(F.col("d") * 86400 + 1_704_067_200).alias("landed_at"),
    )
    arrivals.load_by_arrival(spark, df, silver, "ev")
    before = control.lookup(spark, silver, ["ev"])["ev"]

    def crash(entity):
        raise RuntimeError("made-up crash for the test")

    with pytest.raises(RuntimeError):
        arrivals.repair_missing_versions(spark, df, silver, "ev", after_write=crash)
    assert control.lookup(spark, silver, ["ev"])["ev"].load_seq == before.load_seq
    again = arrivals.repair_missing_versions(spark, df, silver, "ev")
    assert [(r.rec_id, r.row_version) for r in again.collect()] == [(1, 2)]
    versions = sorted((r.rec_id, r.row_version) for r in read_table(spark, f"{silver}/ev").collect())
    assert versions == [(1, 1), (1, 2), (2, 1)]
    after = control.lookup(spark, silver, ["ev"])["ev"]
    assert (after.load_seq, after.mark_micros) == (before.load_seq + 1, before.mark_micros)
