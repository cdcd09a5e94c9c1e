"""Full loads and compactions: whatever fails, each row stays readable once."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import tables
from tidemark.operators.tables import append_batch, compact_table, owned_batch, read_table, replace_table, replaced_folders
from tidemark.plans.batch import EntitySpec, full_load_entity, load_incremental
from tidemark.plans.config import config_driven_load
from tidemark.sources import fs
from tidemark.streaming.load import stream_load
from tests.test_ownership import CONFIG, rows

AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)


def ids(spark, table) -> list[int]:
    return sorted(r.id for r in read_table(spark, table).select("id").collect())


def fault(*_):
    raise RuntimeError("made-up crash")


@pytest.mark.parametrize("step", ["before the switch", "during the switch"])
def test_a_crashed_full_load_or_compaction_changes_nothing(spark, workdir, monkeypatch, step):
    table = f"{workdir}/t"
    for n in range(4):
        append_batch(spark, rows(spark, 5, n * 5), table, owned_batch("a", "stream", n))
    check = fault if step == "before the switch" else tables.unfenced
    if step == "during the switch":
        monkeypatch.setattr(tables.fs, "create_new", fault)
    for attempt in (lambda: compact_table(spark, table, check=check), lambda: replace_table(rows(spark, 2), table, "a", check)):
        with pytest.raises(RuntimeError, match="made-up crash"):
            attempt()
        assert ids(spark, table) == list(range(20))
    monkeypatch.undo()
    assert compact_table(spark, table) > 0
    assert ids(spark, table) == list(range(20))
    replace_table(rows(spark, 2), table, "a")
    assert ids(spark, table) == [0, 1]


def test_compaction_between_stream_runs(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    table = f"{silver}/a"
    for n in range(5):
        rows(spark, 10, n * 10).write.mode("append").parquet(f"{raw}/a")
        assert stream_load(spark, raw, silver).collect()[0].rows_loaded == 10
    before = sum(fs.size_and_files(spark, f"{table}/{f}")[1] for f in tables.live_folders(spark, table))
    stamps = sorted(map(tuple, read_table(spark, table).collect()))
    saved = compact_table(spark, table)
    assert sum(fs.size_and_files(spark, f"{table}/{f}")[1] for f in tables.live_folders(spark, table)) == before - saved < before
    assert compact_table(spark, table) == 0  # a second one finds nothing to do
    assert sorted(map(tuple, read_table(spark, table).collect())) == stamps
    assert len(replaced_folders(spark, table)) == 4  # the newest batch could still be replayed
    rows(spark, 10, 50).write.mode("append").parquet(f"{raw}/a")
    assert stream_load(spark, raw, silver).collect()[0].audited_rows == 10
    assert ids(spark, table) == list(range(60))


def test_large_files_are_left_alone(spark, workdir):
    table = f"{workdir}/t"
    for n in range(4):
        append_batch(spark, rows(spark, 2000 if n else 5, n * 2000).coalesce(1), table, n)
    assert compact_table(spark, table, file_bytes=8_000) == 0


def test_a_replaced_batch_cannot_be_written_again(spark, workdir):
    for n in range(3):
        append_batch(spark, rows(spark, 5, n * 5), f"{workdir}/t", n)
    compact_table(spark, f"{workdir}/t")
    with pytest.raises(ValueError, match="replaced"):
        append_batch(spark, rows(spark, 5), f"{workdir}/t", 0)


@pytest.mark.parametrize("full_first", [False, True])
def test_full_and_incremental_loads_share_a_target(spark, workdir, full_first):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 10).write.parquet(f"{raw}/a")
    rows(spark, 3, 100).write.parquet(f"{raw}/b")
    config = spark.createDataFrame(
        [("a", "s", "t", "daily", None, True, True, "modified_at"), ("b", "s", "t", "daily", None, True, False, None)], CONFIG
    )
    for entity in ["b", "a"] if full_first else ["a", "b"]:
        config_driven_load(spark, raw, silver, config, AS_OF, entities=[entity]).collect()
    assert ids(spark, f"{silver}/s/t") == [*range(10), 100, 101, 102]
    rows(spark, 2, 200).write.mode("overwrite").parquet(f"{raw}/b")
    found = config_driven_load(spark, raw, silver, config, datetime(2024, 6, 3, tzinfo=timezone.utc)).collect()
    assert {(r.entity_name, r.status, r.rows_loaded) for r in found} == {("a", "empty", 0), ("b", "loaded", 2)}
    assert ids(spark, f"{silver}/s/t") == [*range(10), 200, 201]


def test_a_full_load_may_change_types_of_its_own_table_only(spark, workdir):
    replace_table(rows(spark, 2), f"{workdir}/t", "a")
    replace_table(rows(spark, 3).withColumn("id", F.col("id").cast("string")), f"{workdir}/t", "a")
    assert read_table(spark, f"{workdir}/t").count() == 3
    with pytest.raises(tables.SchemaConflict):
        replace_table(rows(spark, 2), f"{workdir}/t", "b")


def test_streaming_into_a_full_loaded_table_is_refused(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 5).write.parquet(f"{raw}/a")
    assert full_load_entity(spark, raw, silver, EntitySpec("a")).status == "loaded"
    assert stream_load(spark, raw, silver).collect()[0].status == "refused"
    assert load_incremental(spark, raw, silver).collect()[0].status == "refused"
    assert ids(spark, f"{silver}/a") == list(range(5))
