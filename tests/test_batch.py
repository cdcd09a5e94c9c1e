"""Batch loads of small hand-built raw zones."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import control
from tidemark.operators.guard import ConcurrentRunError, DisplacedRunError, run_lock
from tidemark.operators.tables import read_table
from tidemark.plans.batch import EntitySpec, load_entity, load_incremental
from tidemark.sources import fs, list_entities, resolve_schema

UTC = timezone.utc
ONE_LINE = '{"type":"struct","fields":[{"name":"id","type":"long","nullable":true,"metadata":{}},{"name":"modified_at","type":"timestamp","nullable":true,"metadata":{}}]}'


def _rows(spark, rows):
    """(id, name, modified_at as 'YYYY-MM-DD HH:MM:SS' UTC or None)"""
    return spark.createDataFrame(rows, "id long, name string, m string").select(
        "id", "name", F.to_utc_timestamp(F.to_timestamp("m"), "UTC").alias("modified_at")
    )


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs_ in os.walk(path) for f in fs_)


def test_schema_files_resolve_whole_text(spark, workdir):
    raw = f"{workdir}/raw"
    docs = {
        "one": ONE_LINE,
        "pretty": ONE_LINE.replace(",", ",\n  ").replace("{", "{\n"),
        "empty": '{"type":"struct","fields":[]}',
        "broken": ONE_LINE[:60],
    }
    for name, text in docs.items():
        fs.write_text(spark, f"{raw}/schemas/{name}_schema.json", text)
    got = {n: resolve_schema(spark, raw, n).source for n in [*docs, "missing"]}
    assert got == {"one": "declared", "pretty": "declared", "empty": "inferred", "broken": "failed", "missing": "inferred"}
    assert [f.name for f in resolve_schema(spark, raw, "pretty").schema.fields] == ["id", "modified_at"]


def test_discovery_lists_entity_folders_only(spark, workdir):
    raw = f"{workdir}/raw"
    for folder in ("a", "b", "schemas", "_temporary", ".hidden"):
        fs.write_text(spark, f"{raw}/{folder}/x.txt", "x")
    fs.write_text(spark, f"{raw}/README.txt", "x")
    assert list_entities(spark, raw) == ["a", "b"]
    with pytest.raises(FileNotFoundError):
        list_entities(spark, f"{workdir}/nowhere")


def test_incremental_runs_idle_rerun_and_late_rows(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _rows(spark, [(1, "a", "2024-01-10 00:00:00"), (2, "b", "2024-01-12 00:00:00"), (3, "n", None)]).write.parquet(
        f"{raw}/ev"
    )
    first = load_incremental(spark, raw, silver).collect()[0]
    assert (first.status, first.rows_loaded) == ("loaded", 2)
    before = _files(silver + "/ev")
    idle = load_incremental(spark, raw, silver).collect()[0]
    assert (idle.status, idle.rows_loaded) == ("empty", 0) and idle.new_watermark == first.new_watermark
    assert _files(silver + "/ev") == before
    # a late row (at or before the mark) and an update with a later change time
    _rows(spark, [(4, "late", "2024-01-11 00:00:00"), (1, "a2", "2024-01-13 00:00:00")]).write.mode("append").parquet(
        f"{raw}/ev"
    )
    third = load_incremental(spark, raw, silver).collect()[0]
    assert third.rows_loaded == 1
    names = sorted(r.name for r in read_table(spark, f"{silver}/ev").collect())
    assert names == ["a", "a2", "b"]  # both versions of id 1 are kept; the late row is not


def test_crash_between_write_and_mark_is_retried_once(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _rows(spark, [(i, "x", f"2024-01-{i:02d} 00:00:00") for i in range(1, 6)]).write.parquet(f"{raw}/ev")

    def crash(entity):
        raise RuntimeError("made-up crash for the test")

    assert load_incremental(spark, raw, silver, after_write=crash).collect()[0].status == "failed"
    assert control.lookup(spark, silver, ["ev"])["ev"].mark_micros is None
    load_incremental(spark, raw, silver)
    assert read_table(spark, f"{silver}/ev").count() == 5


def test_broken_entities_fail_alone(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _rows(spark, [(1, "a", "2024-01-10 00:00:00")]).write.parquet(f"{raw}/good")
    spark.createDataFrame([(1, "no time")], "id long, name string").write.parquet(f"{raw}/no_time")
    _rows(spark, [(1, "a", "2024-01-10 00:00:00")]).write.parquet(f"{raw}/o'brien")
    _rows(spark, [(1, "a", "2024-01-10 00:00:00")]).write.parquet(f"{raw}/nested/2024/01")
    report = {r.entity: r for r in load_incremental(spark, raw, silver).collect()}
    assert report["good"].status == "loaded" and report["o'brien"].status == "loaded"
    assert report["no_time"].status == "failed" and "modified_at" in report["no_time"].error
    assert report["nested"].status == "failed"
    recursive = {"nested": EntitySpec("nested", options={"recursiveFileLookup": "true"})}
    again = load_incremental(spark, raw, silver, ["nested"], specs=recursive).collect()[0]
    assert again.status == "loaded" and again.rows_loaded == 1
    assert control.lookup(spark, silver, ["o'brien"])["o'brien"].effective_mark == datetime(2024, 1, 10, tzinfo=UTC)


def test_type_conflict_leaves_silver_and_mark(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _rows(spark, [(1, "a", "2024-01-10 00:00:00")]).write.parquet(f"{raw}/ev")
    load_incremental(spark, raw, silver)
    changed = spark.createDataFrame([("x", "b")], "id string, name string").withColumn(
        "modified_at", F.to_timestamp(F.lit("2024-02-01 00:00:00"))
    )
    specs = {"ev": EntitySpec("ev", source=f"{raw}/ev2")}
    changed.write.parquet(f"{raw}/ev2")
    r = load_incremental(spark, raw, silver, ["ev"], specs=specs).collect()[0]
    assert r.status == "failed" and "id" in r.error
    assert read_table(spark, f"{silver}/ev").count() == 1
    assert control.lookup(spark, silver, ["ev"])["ev"].effective_mark == datetime(2024, 1, 10, tzinfo=UTC)


def test_a_second_run_on_the_same_root_is_refused(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    _rows(spark, [(1, "a", "2024-01-10 00:00:00")]).write.parquet(f"{raw}/ev")
    with run_lock(spark, silver) as first:
        with pytest.raises(ConcurrentRunError):
            load_incremental(spark, raw, silver)
        # an operator who knows better breaks the lock; the displaced run can no longer commit
        assert load_incremental(spark, raw, silver, break_lock=True).collect()[0].status == "loaded"
        with pytest.raises(DisplacedRunError):
            first.check()
        late = load_entity(spark, raw, silver, EntitySpec("ev"), control.MarkState("ev"), check=first.check)
        assert late.status == "failed" and "taken over" in late.error
    assert read_table(spark, f"{silver}/ev").count() == 1
    assert load_incremental(spark, raw, silver).collect()[0].status == "empty"


def test_parallel_entity_loads_match_serial(spark, workdir):
    raw = f"{workdir}/raw"
    for e in ("a", "b", "c", "d"):
        _rows(spark, [(i, e, f"2024-01-{i:02d} 00:00:00") for i in range(1, 9)]).write.parquet(f"{raw}/{e}")
    serial = {r.entity: (r.status, r.rows_loaded) for r in load_incremental(spark, raw, f"{workdir}/s1").collect()}
    parallel = {
        r.entity: (r.status, r.rows_loaded)
        for r in load_incremental(spark, raw, f"{workdir}/s2", max_parallel=4).collect()
    }
    assert serial == parallel == {e: ("loaded", 8) for e in "abcd"}
    marks = control.lookup(spark, f"{workdir}/s2", list("abcd"))
    assert {m.load_seq for m in marks.values()} == {1}


def test_schema_folder_is_resolved_in_one_job(spark, workdir):
    from tidemark.sources import schema_files, schema_resolution

    raw = f"{workdir}/raw"
    fs.write_text(spark, f"{raw}/schemas/ev_schema.json", ONE_LINE)
    fs.write_text(spark, f"{raw}/schemas/o'brien_schema.json", '{"type":"struct","fields":[]}')
    fs.write_text(spark, f"{raw}/schemas/bad_schema.json", "{not json")
    got = {(r.entity, r.schema_source, r.declared_columns) for r in schema_resolution(schema_files(spark, raw)).collect()}
    assert got == {("ev", "declared", 2), ("o'brien", "inferred", 0), ("bad", "failed", 0)}


def test_file_listing_feeds_the_inventory(spark, workdir):
    from tidemark.sources import entity_inventory, file_listing

    raw = f"{workdir}/raw"
    spark.range(5).write.parquet(f"{raw}/a/2024/01/01/0000")
    spark.range(5).write.parquet(f"{raw}/b")
    fs.write_text(spark, f"{raw}/schemas/a_schema.json", ONE_LINE)
    fs.write_text(spark, f"{raw}/README.txt", "x")
    listing = file_listing(spark, raw)
    paths = [r.path for r in listing.collect()]
    assert all(not p.startswith(("/", "file:")) for p in paths)
    got = {r.entity: (r.files, r.data_files) for r in entity_inventory(listing).collect()}
    assert set(got) == {"a", "b"} and all(files == data for files, data in got.values())
