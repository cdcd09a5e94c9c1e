"""Run-once stream loads of small hand-built raw zones."""

from __future__ import annotations

import os

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.tables import read_table
from tidemark.plans.batch import EntitySpec, load_incremental
from tidemark.sources import fs
from tidemark.streaming.load import saved_schema, stream_load

UTC = timezone.utc


def _part(spark, ids, extra=False):
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id long, name string")
    return df.withColumn("amount", F.lit("1.25").cast("decimal(18,2)")) if extra else df


def test_each_file_once_across_restarts_with_new_column(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _part(spark, [1, 2]).write.parquet(f"{raw}/ev/a")
    c1, c2 = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC)
    spec_opts = {"ev": EntitySpec("ev", options={"recursiveFileLookup": "true"})}
    r1 = stream_load(spark, raw, silver, specs=spec_opts, clock=c1).collect()[0]
    assert (r1.status, r1.rows_loaded, r1.audited_rows) == ("loaded", 2, 2)
    r_idle = stream_load(spark, raw, silver, specs=spec_opts, clock=c2).collect()[0]
    assert (r_idle.status, r_idle.rows_loaded, r_idle.new_watermark) == ("empty", 0, c2.replace(tzinfo=None))
    _part(spark, [3], extra=True).write.parquet(f"{raw}/ev/b")
    r2 = stream_load(spark, raw, silver, specs=spec_opts, clock=datetime(2024, 3, 1, tzinfo=UTC)).collect()[0]
    assert (r2.rows_loaded, r2.audited_rows, list(r2.added_columns)) == (1, 1, ["amount"])
    rows = sorted((r.id, r.amount is None, r.processing_time) for r in read_table(spark, f"{silver}/ev").collect())
    assert rows == [
        (1, True, datetime(2024, 1, 1)),
        (2, True, datetime(2024, 1, 1)),
        (3, False, datetime(2024, 3, 1)),
    ]
    assert [f.name for f in saved_schema(spark, silver, "ev").fields] == ["id", "name", "amount"]


def test_old_files_are_read_and_modes_do_not_mix(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _part(spark, [1]).write.parquet(f"{raw}/s")
    stream_load(spark, raw, silver)
    _part(spark, [2]).write.parquet(f"{raw}/s/old")
    for e in fs.list_dir(spark, f"{raw}/s/old"):
        fs.set_modification_time(spark, e.path, 1_262_304_000_000)  # 2010-01-01
    specs = {"s": EntitySpec("s", options={"recursiveFileLookup": "true"})}
    assert stream_load(spark, raw, silver, specs=specs).collect()[0].rows_loaded == 1
    refused = load_incremental(spark, raw, silver, ["s"]).collect()[0]
    assert refused.status == "refused"
    spark.createDataFrame([(1,)], "id long").withColumn("modified_at", F.current_timestamp()).write.parquet(f"{raw}/b")
    load_incremental(spark, raw, silver, ["b"])
    assert stream_load(spark, raw, silver, ["b"]).collect()[0].status == "refused"


def test_entity_names_that_need_escaping(spark, workdir):
    raw = f"{workdir}/raw"
    names = ["o'brien adj", "pct%20x", "br[a]ce{s}"]
    for name in names:
        spark.range(3).withColumn("modified_at", F.current_timestamp()).write.parquet(f"{raw}/{name}")
    streamed = {r.entity: r.rows_loaded for r in stream_load(spark, raw, f"{workdir}/s").collect()}
    batched = {r.entity: r.rows_loaded for r in load_incremental(spark, raw, f"{workdir}/b").collect()}
    assert streamed == batched == {n: 3 for n in names}


def test_a_micro_batch_replayed_after_a_crash_is_written_once(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _part(spark, [1, 2, 3]).write.parquet(f"{raw}/ev")
    assert stream_load(spark, raw, silver).collect()[0].rows_loaded == 3
    # Losing the commit marker is what a crash between the sink write and the
    # checkpoint commit leaves behind: the next run replays that micro-batch.
    commits = f"{workdir}/silver/_checkpoints/ev/data/commits"
    assert fs.delete(spark, f"{commits}/0")
    replay = stream_load(spark, raw, silver).collect()[0]
    assert replay.rows_loaded == 3
    assert sorted(r.id for r in read_table(spark, f"{silver}/ev").collect()) == [1, 2, 3]


def test_a_lost_checkpoint_is_refused_instead_of_overwriting_batches(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _part(spark, [1, 2]).write.parquet(f"{raw}/ev")
    stream_load(spark, raw, silver).collect()
    assert fs.delete(spark, f"{silver}/_checkpoints/ev", True)
    r = stream_load(spark, raw, silver).collect()[0]
    assert r.status == "refused" and "checkpoint" in r.error
    assert read_table(spark, f"{silver}/ev").count() == 2


def test_loaded_files_can_be_archived_out_of_the_listed_folder(spark, workdir):
    raw, silver, archive = f"{workdir}/raw", f"{workdir}/silver", f"{workdir}/archive"
    _part(spark, [1, 2]).write.parquet(f"{raw}/ev/a")
    spec = {
        "ev": EntitySpec(
            "ev", options={"recursiveFileLookup": "true", "cleanSource": "archive", "sourceArchiveDir": archive}
        )
    }
    assert stream_load(spark, raw, silver, specs=spec).collect()[0].rows_loaded == 2
    _part(spark, [3]).write.parquet(f"{raw}/ev/b")
    assert stream_load(spark, raw, silver, specs=spec).collect()[0].rows_loaded == 1
    assert sorted(r.id for r in read_table(spark, f"{silver}/ev").collect()) == [1, 2, 3]
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".parquet")]
    left = [f for _, _, files in os.walk(f"{raw}/ev") for f in files if f.endswith(".parquet")]
    # files of the first run were moved out once the run after it started
    assert archived and not any(f in left for f in archived)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrivals=st.lists(st.lists(st.integers(min_value=1, max_value=4), min_size=0, max_size=3), min_size=1, max_size=3))
def test_any_arrival_pattern_loads_each_file_once(spark, workdir, arrivals):
    """``arrivals`` lists, per run, the row counts of the files that land before it."""
    import uuid

    run = f"{workdir}/{uuid.uuid4().hex[:8]}"
    raw, silver = f"{run}/raw", f"{run}/silver"
    next_id, expected = 0, []
    for files in arrivals:
        for n in files:
            ids = list(range(next_id, next_id + n))
            next_id += n
            expected += ids
            _part(spark, ids).coalesce(1).write.parquet(f"{raw}/ev/f{next_id}")
        spec = {"ev": EntitySpec("ev", options={"recursiveFileLookup": "true"})}
        stream_load(spark, raw, silver, ["ev"], specs=spec).collect()
    got = sorted(r.id for r in read_table(spark, f"{silver}/ev").collect()) if expected else []
    assert got == sorted(expected)


def test_folder_columns_are_kept_as_in_batch_mode(spark, workdir):
    raw = f"{workdir}/raw"
    rows = spark.range(4).selectExpr("id", "current_timestamp() AS modified_at", "IF(id < 3, 'EU', 'US') AS region")
    rows.write.partitionBy("region").parquet(f"{raw}/ev")
    for schema in (None, rows.drop("region").schema, rows.schema):
        name = "none" if schema is None else f"declared{len(schema)}"
        specs = {"ev": EntitySpec("ev", schema=schema)}
        stream_load(spark, raw, f"{workdir}/s-{name}", specs=specs)
        load_incremental(spark, raw, f"{workdir}/b-{name}", ["ev"], specs=specs)
        for side in "sb":
            table = read_table(spark, f"{workdir}/{side}-{name}/ev")
            assert sorted((r.id, r.region) for r in table.collect()) == [(0, "EU"), (1, "EU"), (2, "EU"), (3, "US")]
