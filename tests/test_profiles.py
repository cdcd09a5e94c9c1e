"""Approximate and wide profiles, checked against exact DuckDB computations."""

from __future__ import annotations

from datetime import timezone

from tests.conftest import duck
from tidemark.operators.profile import approx_distinct
from tidemark.reports import CHANGE_FEEDS, profiles


def test_column_profile_matches_exact_counts(spark, tables_dir):
    con = duck(tables_dir)
    got = {(r["entity"], r["column_name"]): r for r in profiles.column_profile(spark, tables_dir).collect()}
    for entity in CHANGE_FEEDS:
        cols = [d[0] for d in con.execute(f"SELECT * FROM {entity} LIMIT 0").description]
        total = con.execute(f"SELECT count(*) FROM {entity}").fetchall()[0][0]
        for c in cols:
            nulls, first = con.execute(
                f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), min(landed_at) FILTER (WHERE "{c}" IS NOT NULL) FROM {entity}'
            ).fetchall()[0]
            row = got.pop((entity, c))
            assert row["rows"] == total
            assert row["null_rows"] == nulls
            if first is None:
                assert row["first_filled_landed_at"] is None
            else:
                assert row["first_filled_landed_at"].replace(tzinfo=timezone.utc) == first
    assert not got


def test_approx_distinct_records_within_bounds(spark, tables_dir):
    con = duck(tables_dir)
    got = profiles.approx_distinct_records(spark, tables_dir).collect()
    assert got
    for r in got:
        rows, exact = con.execute(
            f"SELECT count(*), count(DISTINCT rec_id) FROM {r['entity']} WHERE company IS NOT DISTINCT FROM ?",
            [r["company"]],
        ).fetchall()[0]
        assert r["rows"] == rows
        if exact < 1000:
            assert r["distinct_records"] == exact
        else:
            assert abs(r["distinct_records"] - exact) <= 0.05 * exact


def test_landing_lag_quantiles_within_rank_tolerance(spark, tables_dir):
    con = duck(tables_dir)
    for r in profiles.landing_lag_quantiles(spark, tables_dir).collect():
        lags = [
            x[0]
            for x in con.execute(
                f"SELECT (epoch_us(landed_at) - epoch_us(modified_at)) // 1000000 FROM {r['entity']} "
                "WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' ORDER BY 1"
            ).fetchall()
        ]
        n = len(lags)
        assert r["rows"] == n and r["max_lag"] == lags[-1]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(lags) if v == r[col]]
            assert ranks, col
            target = p * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_small_groups_are_counted_exactly(spark):
    ids = spark.range(300 * 999).selectExpr("IF(id % 300 = 0, NULL, id % 300) AS company", "id AS rec_id")
    counts = approx_distinct(ids.union(ids), ["company"], "rec_id").collect()
    assert len(counts) == 300 and {(r["rows"], r["distinct_records"]) for r in counts} == {(2 * 999, 999)}
