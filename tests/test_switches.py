"""Moving an entity between load modes, due times carried over runs, and recorded schemas."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.tables import read_table
from tidemark.plans.batch import EntitySpec, load_incremental
from tidemark.plans.config import config_driven_load
from tidemark.sources import fs, inferred
from tidemark.streaming.load import stream_load
from tidemark.streaming.switch import switch_to_stream
from tests.test_ownership import CONFIG, rows
from tests.test_rewrites import fault

AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("crash", [False, True])
def test_switch_adds_what_batch_loads_skipped(spark, workdir, crash):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    day = "2024-01-0"
    first = [(1, day + "2"), (1, day + "2"), (2, None), (2, None), (3, "1900-01-01"), (4, day + "5")]
    late = [(1, day + "2"), (5, day + "3"), (None, None)]  # the first is a third copy of a loaded row
    shape = "id int, day string"
    for part in (first, late):
        frame = spark.createDataFrame(part, shape).select("id", F.to_timestamp("day").alias("modified_at"))
        frame.write.mode("append").parquet(f"{raw}/a")
        load_incremental(spark, raw, silver).collect()
    if crash:
        with pytest.raises(RuntimeError, match="made-up"):
            switch_to_stream(spark, raw, silver, EntitySpec("a"), clock=AS_OF, after_write=fault)
    assert switch_to_stream(spark, raw, silver, EntitySpec("a"), clock=AS_OF) == 6
    found = Counter((r.id, r.stamped) for r in read_table(spark, f"{silver}/a").select("id", F.col("processing_time").isNotNull().alias("stamped")).collect())
    assert found == {(1, False): 2, (4, False): 1, (1, True): 1, (2, True): 2, (3, True): 1, (5, True): 1, (None, True): 1}
    assert load_incremental(spark, raw, silver).collect()[0].status == "refused"
    assert stream_load(spark, raw, silver).collect()[0].status == "empty"
    spark.createDataFrame([(6, None)], shape).select("id", F.to_timestamp("day").alias("modified_at")).write.mode("append").parquet(f"{raw}/a")
    assert stream_load(spark, raw, silver).collect()[0].rows_loaded == 1
    assert read_table(spark, f"{silver}/a").count() == 10


def test_due_times_and_marks_carry_over(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 4).write.parquet(f"{raw}/a")
    config = spark.createDataFrame([("a", "s", "t", "daily", None, True, True, "modified_at"), ("b", "s", "u", "daily", None, True, True, None)], CONFIG)
    got = []
    for hours in (0, 12, 24, 36):
        if hours == 24:
            rows(spark, 2, 10).write.mode("append").parquet(f"{raw}/a")
        run = config_driven_load(spark, raw, silver, config, AS_OF + timedelta(hours=hours)).collect()
        got.append(sorted((r.entity_name, r.status, r.rows_loaded) for r in run))
    missing = ("b", "missing", 0)
    assert got == [[("a", "loaded", 4), missing], [missing], [("a", "loaded", 2), missing], [missing]]


def test_a_configuration_is_not_written_over_itself(spark, workdir):
    raw, silver, path = f"{workdir}/raw", f"{workdir}/silver", f"{workdir}/config"
    rows(spark, 4).write.parquet(f"{raw}/a")
    spark.createDataFrame([("a", "s", "t", "daily", None, True, True, "modified_at")], CONFIG).write.parquet(path)
    with pytest.raises(ValueError, match="elsewhere"):
        config_driven_load(spark, raw, silver, spark.read.parquet(path), AS_OF, config_out=f"file:{path}/")
    assert spark.read.parquet(path).count() == 1 and not fs.exists(spark, silver)
    config_driven_load(spark, raw, silver, spark.read.parquet(path), AS_OF, config_out=f"{path}_next")
    assert spark.read.parquet(f"{path}_next").select(F.unix_seconds("last_processed_timestamp")).collect()[0][0] == AS_OF.timestamp()


def test_an_entity_configured_as_incremental_goes_on_from_its_full_load(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 5).write.parquet(f"{raw}/a")
    for n, incremental in enumerate((False, True, True)):
        config = spark.createDataFrame([("a", "s", "t", "daily", None, True, incremental, "modified_at")], CONFIG)
        run = config_driven_load(spark, raw, silver, config, AS_OF + timedelta(days=n)).collect()[0]
        assert (run.status, run.rows_loaded) == [("loaded", 5), ("loaded", 2), ("empty", 0)][n]
        if n == 0:
            rows(spark, 2, 5).write.mode("append").parquet(f"{raw}/a")
    assert read_table(spark, f"{silver}/s/t").count() == 7


def test_recorded_schema_opens_new_files_only(spark, workdir, monkeypatch):
    source, record = f"{workdir}/raw/a", f"{workdir}/record"
    opened = []
    merged = inferred._merged
    monkeypatch.setattr(inferred, "_merged", lambda s, paths, o: opened.append(list(paths)) or merged(s, paths, o))
    rows(spark, 4).write.parquet(source)
    assert inferred.recorded_schema(spark, source, record, {}) is None  # too few files to need one

    def names() -> list[str]:
        return inferred.recorded_schema(spark, source, record, {}, record_from=1).fieldNames()

    assert names() == names() == ["id", "modified_at"] and opened == [[source]]
    rows(spark, 1).withColumn("note", F.lit("x")).coalesce(1).write.mode("append").parquet(source)
    assert names() == names() == ["id", "modified_at", "note"]
    assert len(opened) == 2 and len(opened[1]) == 1 and opened[1] != [source]


def test_declared_csv_columns_are_never_swapped(spark, workdir):
    schema = T.StructType.fromDDL("a int, b int, modified_at timestamp")
    for name, header in (("same", "a,b,modified_at"), ("swapped", "b,a,modified_at")):
        text = f"{header}\n1,2,2024-01-01T00:00:00.000000Z"
        spark.createDataFrame([(text,)], "v string").coalesce(1).write.text(f"{workdir}/raw/{name}")
    specs = {n: EntitySpec(n, fmt="csv", schema=schema) for n in ("same", "swapped")}
    found = {r.entity: r.status for r in load_incremental(spark, f"{workdir}/raw", f"{workdir}/silver", specs=specs).collect()}
    assert found == {"same": "loaded", "swapped": "failed"}
    assert [(r.a, r.b) for r in read_table(spark, f"{workdir}/silver/same").collect()] == [(1, 2)]


def test_stream_of_partition_folders_under_a_name_with_glob_characters(spark, workdir):
    rows(spark, 4).withColumn("k", F.col("id") % 2).write.partitionBy("k").parquet(f"{workdir}/raw/a[1]{{x}}")
    for expected in ("loaded", "empty"):
        got = stream_load(spark, f"{workdir}/raw", f"{workdir}/silver").collect()[0]
        assert got.status == expected, got.error
    assert sorted((r.id, r.k) for r in read_table(spark, f"{workdir}/silver/a[1]{{x}}").collect()) == [(0, 0), (1, 1), (2, 0), (3, 1)]
