"""Finance and configuration reports on small hand-made rows, with keys that hold most of them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.operators.current import current_records, refresh_current
from tidemark.operators.history import validity_periods
from tidemark.operators.ordered import join_spread, with_previous
from tidemark.reports.ledger import open_balances, trial_balance
from tidemark.reports.settings import refresh_waits
from tests.test_rewrites import fault

START = datetime(2024, 1, 1)


@pytest.fixture()
def many_tasks(spark):
    """Small results keep their number of tasks."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_validity_periods_of_a_record_spread_over_tasks(spark, many_tasks):
    # made-up history: one record with most versions, whose change times jump back now and then
    times = [(1, v, START + timedelta(hours=v if v % 7 else v - 40), v % 11 == 0) for v in range(1, 400)]
    times += [(0, 1, START, False), (2, 1, START, False), (2, 2, START, False), (2, 3, None, False), (3, 1, START, True)]
    frame = spark.createDataFrame(times + times[:50], "rec_id int, row_version int, modified_at timestamp, is_deleted boolean")
    expected = set()
    for key, version, at, deleted in times:
        later = [t for k, v, t, _ in times if k == key and v > version and t]
        if at and not deleted and (not later or at < min(later)):
            expected.add((key, version, at, min(later, default=None)))
    found = validity_periods(frame).select("rec_id", "row_version", "valid_from", "valid_to").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_previous_rows_across_tasks(spark, many_tasks):
    frame = spark.createDataFrame([("hot", n) for n in range(300)] + [(None, 1), (None, 2), ("z", 5)], "k string, n int")
    found = {(r.k, r.n): r.previous and r.previous.n for r in with_previous(frame, "k", ["n"]).collect()}
    assert found == {("hot", n): n - 1 if n else None for n in range(300)} | {(None, 1): None, (None, 2): 1, ("z", 5): None}


def test_a_hot_key_joins_in_several_tasks(spark, many_tasks):
    rows = spark.range(1000).withColumn("k", F.when(F.col("id") < 800, "hot").when(F.col("id") < 900, F.col("id").cast("string")))
    details = spark.createDataFrame([("hot", 1), ("850", 2), ("unused", 3)], "k string, d int")
    found = join_spread(rows, details, "k", "id", rows, "left", rows_per_task=100).withColumn("task", F.spark_partition_id()).cache()
    assert found.count() == 1000
    counts = {r.d: (r.n, r.tasks) for r in found.groupBy("d").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()}
    assert counts[1][0] == 800 and counts[1][1] > 3 and counts[2][0] == 1 and counts[None][0] == 199


def test_trial_balance_keeps_idle_accounts(spark):
    rows = [("x", "1", date(2024, 1, 5), "10.50"), ("x", "1", date(2024, 1, 9), "-4.00"), ("x", "2", date(2024, 3, 1), "-1.25"), ("X", "1", date(2024, 3, 2), "2.00")]
    frame = spark.createDataFrame(rows, "company string, main_account string, posting_date date, a string").withColumn("amount_mst", F.col("a").cast("decimal(18,2)"))
    found = {(r.month.month, r.company, r.main_account): [str(v) for v in r[3:]] for r in trial_balance(frame).collect()}
    assert found == {
        (1, "x", "1"): ["0.00", "10.50", "4.00", "6.50"],
        (3, "x", "1"): ["6.50", "0.00", "0.00", "6.50"],
        (3, "x", "2"): ["0.00", "0.00", "1.25", "-1.25"],
        (3, "X", "1"): ["0.00", "2.00", "0.00", "2.00"],
    }
    assert trial_balance(frame.limit(0)).count() == 0


def test_payments_settle_the_oldest_charges(spark):
    rows = [
        ("a", "USD", date(2024, 1, 1), 100), ("a", "USD", date(2024, 5, 20), 50), ("a", "USD", date(2024, 6, 30), 7), ("a", "USD", date(2024, 2, 1), -120),
        ("a", None, date(2024, 6, 1), -5), ("b", "USD", date(2024, 6, 1), 5), ("b", "USD", date(2024, 6, 2), -5), ("b", "USD", date(2024, 7, 1), 9),
    ]
    frame = spark.createDataFrame(rows, "account string, currency string, txn_date date, amount int").withColumn("customer_name", F.lit("n"))
    found = {(r.account, r.currency): list(map(int, r[3:])) for r in open_balances(frame, date(2024, 6, 30)).collect()}
    assert found == {("a", "USD"): [7, 30, 0, 0, 0], ("a", None): [0, 0, 0, 0, 5]}


def test_waits_join_where_a_save_leaves_the_entity_due(spark):
    day = lambda n: datetime(2024, 1, n)
    rows = [  # change, when, removed, active, last processed
        (1, day(1), False, True, None), (2, day(2), False, True, None),  # due from day 1
        (3, day(3), False, True, day(3)),  # loaded: due again on day 4
        (4, day(6), False, False, day(3)), (5, day(8), False, True, day(3)), (6, day(8), True, True, None), (7, day(9), False, True, day(8)),
    ]
    shape = "change_id int, changed_at timestamp, is_deleted boolean, is_active boolean, last_processed_timestamp timestamp"
    frame = spark.createDataFrame(rows, shape).withColumns({"entity_name": F.lit("e"), "refresh_frequency": F.lit(" Daily")})
    found = refresh_waits(frame, datetime(2024, 1, 10)).collect()
    # days 1 to 3, 4 to 6 and from day 9 on
    assert [tuple(r) for r in found] == [("e", 3, 5 * 86400, 2 * 86400, day(9))]


def test_current_table_ignores_late_versions(spark, workdir):
    shape, table = "rec_id int, row_version int, is_deleted boolean, v string", f"{workdir}/current"
    first = spark.createDataFrame([(1, 2, False, "b"), (2, 1, False, "x"), (3, 1, False, "y")], shape)
    second = spark.createDataFrame([(1, 1, False, "a"), (2, 2, True, "x"), (3, 2, False, "z"), (4, 1, True, "never")], shape)
    assert refresh_current(first, table) == {"rows_taken": 3, "inserted": 3, "updated": 0, "removed": 0, "records": 3}
    with pytest.raises(RuntimeError, match="made-up"):
        refresh_current(second, table, check=fault)
    assert current_records(spark, table).count() == 3
    assert refresh_current(second, table) == {"rows_taken": 4, "inserted": 0, "updated": 1, "removed": 1, "records": 2}
    assert refresh_current(second.unionByName(first), table) == {"rows_taken": 7, "inserted": 0, "updated": 0, "removed": 0, "records": 2}
    assert sorted((r.rec_id, r.v) for r in current_records(spark, table).collect()) == [(1, "b"), (3, "z")]
