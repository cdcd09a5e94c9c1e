"""Change-history operators against brute-force Python, including a hot record."""

from __future__ import annotations

import random

from tidemark.operators import history


def test_checkpoint_folder_is_available(spark):
    assert spark.sparkContext.getCheckpointDir() is not None


def test_version_order_with_a_hot_record_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # record 1 holds most versions; times go backwards now and then, also across task boundaries
    for v in range(1, 3001):
        rows.append((1, v, rng.choice([None, 1000 + v, 500 + v, 2000 + v])))
    for rec in range(2, 60):
        for v in range(1, rng.randint(1, 6)):
            rows.append((rec, v, rng.choice([None, 10 * v, 100 - v])))
    rows += rows[:50]  # made-up exact copies
    df = spark.createDataFrame(rows, "rec_id long, row_version long, m long").selectExpr(
        "rec_id", "row_version", "timestamp_seconds(m) AS modified_at"
    )
    got = sorted(
        (r.rec_id, r.row_version, r.prev_row_version)
        for r in history.version_order_violations(df.repartition(8)).collect()
    )
    expected = []
    by_rec = {}
    for rec, v, m in set(rows):
        by_rec.setdefault(rec, []).append((v, m))
    for rec, versions in by_rec.items():
        versions.sort()
        for (pv, pm), (v, m) in zip(versions, versions[1:]):
            if pm is not None and m is not None and m < pm:
                expected.append((rec, v, pv))
    assert got == sorted(expected)


def test_odd_column_names(spark):
    from tidemark.operators import profile

    # made-up rows whose column names contain a dot, a quote and a space
    df = spark.createDataFrame(
        [(1, 1, "x", None), (1, 1, "x", None), (1, 2, None, "y")], "rec_id long, row_version long, `a.b` string, `it's b` string"
    ).withColumn("landed_at", history_ts())
    assert sorted(tuple(r) for r in history.exact_duplicates(df).collect()) == [(1, 1, 2)]
    assert [r["a.b"] for r in history.latest_versions(df).collect()] == [None]
    got = {r.column_name: r.null_rows for r in profile.column_profile(df).collect()}
    assert got == {"rec_id": 0, "row_version": 0, "a.b": 1, "it's b": 2, "landed_at": 0}


def history_ts():
    from pyspark.sql import functions as F

    return F.timestamp_seconds(F.lit(1_700_000_000))


def test_version_audit_counts_missing_extra_and_over_copied(spark):
    # made-up versions: raw has (1,1) twice, (1,2), (2,1); silver lost (2,1), doubled (1,2), gained (3,1)
    raw = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1)], "rec_id long, row_version long")
    silver = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 2), (3, 1)], "rec_id long, row_version long")
    r = history.version_audit(raw, silver).collect()[0]
    assert tuple(r) == (3, 3, 1, 1, 1)
