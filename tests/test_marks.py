"""Mark filters and the control table, on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions import EPOCH, instant_lit, later_than, to_instant
from tidemark.operators import control
from tidemark.plans.batch import increment

UTC = timezone.utc

# id, modified_at as UTC text (None for NULL), passes the epoch, passes 2024-01-15 00:00
BOUNDARY_ROWS = [
    (1, None, False, False),
    (2, "1900-01-01 00:00:00", False, False),
    (3, "1970-01-01 00:00:00", False, False),
    (4, "1970-01-01 00:00:00.000001", True, False),
    (5, "2024-01-15 00:00:00", True, False),
    (6, "2024-01-15 00:00:00.000001", True, True),
]


def _boundary_frame(spark):
    rows = [(i, to_instant(t) if t else None) for i, t, _, _ in BOUNDARY_ROWS]
    micros = [(i, None if t is None else int((t - EPOCH).total_seconds()) * 1_000_000 + t.microsecond) for i, t in rows]
    return spark.createDataFrame(micros, "id long, us long").select("id", F.timestamp_micros("us").alias("modified_at"))


def test_mark_is_strictly_greater_and_null_never_passes(spark):
    df = _boundary_frame(spark)
    from_epoch = sorted(r.id for r in increment(df, "modified_at", EPOCH).collect())
    from_mid = sorted(r.id for r in increment(df, "modified_at", "2024-01-15T00:00:00Z").collect())
    assert from_epoch == [i for i, _, e, _ in BOUNDARY_ROWS if e]
    assert from_mid == [i for i, _, _, m in BOUNDARY_ROWS if m]


def test_marks_ignore_the_session_time_zone(spark):
    df = _boundary_frame(spark)
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(r.id for r in increment(df, "modified_at", "2024-01-15 00:00:00").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert ny == [6]


def test_date_and_wall_clock_change_columns(spark):
    df = spark.createDataFrame(
        [(1, date(2024, 1, 14)), (2, date(2024, 1, 15)), (3, date(2024, 1, 16))], "id long, d date"
    ).withColumn("ntz", F.to_timestamp_ntz(F.concat(F.col("d").cast("string"), F.lit(" 12:00:00"))))
    mark = datetime(2024, 1, 15, 6, 0, tzinfo=UTC)
    by_date = sorted(r.id for r in df.filter(later_than("d", df.schema["d"].dataType, mark)).collect())
    by_ntz = sorted(r.id for r in df.filter(later_than("ntz", df.schema["ntz"].dataType, mark)).collect())
    assert by_date == [3]  # 2024-01-15 is midnight UTC, before the mark
    assert by_ntz == [2, 3]


def test_control_table_init_upsert_and_rewind(spark, workdir):
    silver = f"{workdir}/silver"
    control.init_control(spark, silver)
    control.init_control(spark, silver)
    assert control.control_table(spark, silver).count() == 0
    control.record(
        spark,
        silver,
        [("a", datetime(2024, 1, 10, tzinfo=UTC), 1, "batch"), ("b", datetime(2024, 1, 20, tzinfo=UTC), 1, "batch")],
    )
    updates = spark.createDataFrame(
        [("b", 1704412800000000), ("c", 1706572800000000)], "entity string, us long"
    ).select("entity", F.timestamp_micros("us").alias("last_watermark"))
    control.upsert_marks(spark, silver, updates)
    got = {e: s.effective_mark for e, s in control.lookup(spark, silver, ["a", "b", "c", "d"]).items()}
    assert got == {
        "a": datetime(2024, 1, 10, tzinfo=UTC),
        "b": datetime(2024, 1, 5, tzinfo=UTC),  # moved backwards: the update wins
        "c": datetime(2024, 1, 30, tzinfo=UTC),
        "d": EPOCH,  # never loaded
    }
    states = control.lookup(spark, silver, ["b", "c"])
    assert states["b"].mode == "batch" and states["b"].load_seq == 2 and states["c"].load_seq == 1


def test_null_mark_is_the_epoch(spark, workdir):
    silver = f"{workdir}/silver"
    control.seed(
        spark, silver, spark.range(1).select(F.lit("x").alias("entity"), instant_lit(None).alias("last_watermark"))
    )
    state = control.lookup(spark, silver, ["x"])["x"]
    assert state.stored and state.mark_micros is None and state.effective_mark == EPOCH
    assert control.control_table(spark, silver).collect()[0]["last_watermark"] is None


def test_compaction_keeps_marks_and_bounds_the_log(spark, workdir):
    import os

    silver = f"{workdir}/silver"
    for seq in range(1, 6):
        control.record(spark, silver, [(e, datetime(2024, 1, seq, tzinfo=UTC), seq, "batch") for e in ("a", "b")])
    control.upsert_marks(
        spark, silver, spark.range(1).select(F.lit("b").alias("entity"), instant_lit(EPOCH).alias("last_watermark"))
    )
    before = control.lookup(spark, silver, ["a", "b"])
    assert control.compact_control(spark, silver) == 1
    after = control.lookup(spark, silver, ["a", "b"])
    assert after == before and after["b"].mark_micros == 0 and after["b"].load_seq == 6
    current = f"{silver}/_control_table/gen=1"
    files = [f for _, _, fs_ in os.walk(current) for f in fs_ if f.endswith(".parquet")]
    assert len(files) == 2  # one row per entity
    control.record(spark, silver, [("a", datetime(2024, 2, 1, tzinfo=UTC), after["a"].next_seq, "batch")])
    assert control.lookup(spark, silver, ["a"])["a"].load_seq == 6
    assert os.path.isdir(f"{silver}/_control_table/gen=0")  # the earlier generation is left in place


def test_increment_stats_on_a_date_column_ignores_the_session_zone(spark):
    from datetime import date

    from tidemark.operators.profile import increment_stats

    df = spark.createDataFrame([(date(2024, 1, 14),), (date(2024, 1, 15),), (date(2024, 1, 16),)], "d date")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = increment_stats(df, "d", datetime(2024, 1, 15, 0, 0, tzinfo=UTC)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert (r.rows, r.new_watermark, r.has_new_rows) == (1, date(2024, 1, 16), True)
