"""Each batch folder has one owner, and columns and values survive every way in."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import is_clean_code
from tidemark.operators import control
from tidemark.operators.history import exact_duplicates
from tidemark.operators.tables import merge_schemas, read_table, replace_table
from tidemark.plans.batch import EntitySpec, full_load_entity, load_incremental
from tidemark.plans.config import config_driven_load
from tidemark.plans.outcome import report_history
from tidemark.streaming.load import stream_load

CONFIG = (
    "entity_name string, target_schema string, target_table string, refresh_frequency string, "
    "last_processed_timestamp timestamp, is_active boolean, incremental_load boolean, incremental_field string"
)


def rows(spark, n: int, first: int = 0):
    return spark.range(first, first + n).withColumn("modified_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")))


@pytest.mark.parametrize("stream", [False, True])
def test_entities_that_share_a_target_keep_all_rows(spark, workdir, stream):
    for name, n, first in (("a", 10, 0), ("b", 3, 100)):
        rows(spark, n, first).write.parquet(f"{workdir}/raw/{name}")
    config = spark.createDataFrame([(e, "s", "t", "daily", None, True, True, "modified_at") for e in "ab"], CONFIG)
    as_of = datetime(2024, 6, 1, tzinfo=timezone.utc)
    report = config_driven_load(spark, f"{workdir}/raw", f"{workdir}/silver", config, as_of, stream=stream)
    assert sorted((r.entity_name, r.rows_loaded) for r in report.collect()) == [("a", 10), ("b", 3)]
    assert read_table(spark, f"{workdir}/silver/s/t").count() == 13
    assert {r.entity for r in report_history(spark, f"{workdir}/silver").collect()} == {"a", "b"}


def test_a_stream_that_failed_part_way_keeps_batch_loads_out(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 20).coalesce(1).write.parquet(f"{raw}/a")
    stream_load(spark, raw, silver, specs={"a": EntitySpec("a")}).collect()
    # made-up failure: the run ended before its own mark was stored
    assert control.lookup(spark, silver, ["a"])["a"].load_seq == 2
    assert load_incremental(spark, raw, silver).collect()[0].status == "refused"
    assert read_table(spark, f"{silver}/a").count() == 20


def test_incremental_and_full_loads_do_not_mix(spark, workdir):
    raw, silver = f"{workdir}/raw", f"{workdir}/silver"
    rows(spark, 5).write.parquet(f"{raw}/a")
    assert full_load_entity(spark, raw, silver, EntitySpec("a")).status == "loaded"
    assert load_incremental(spark, raw, silver).collect()[0].status == "refused"
    assert full_load_entity(spark, raw, silver, EntitySpec("a")).rows_loaded == 5
    assert read_table(spark, f"{silver}/a").count() == 5


def test_a_failed_full_load_keeps_the_earlier_export(spark, workdir):
    target = f"{workdir}/silver/a"
    replace_table(rows(spark, 5), target)
    broken = rows(spark, 9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made-up fault")).cast("long")))
    with pytest.raises(Exception, match="made-up fault"):
        replace_table(broken, target)
    assert read_table(spark, target).count() == 5


def test_new_fields_inside_arrays_and_maps_are_kept(spark):
    old = T.StructType.fromDDL("a array<struct<x:int>>, m map<string,struct<x:int>>")
    new = T.StructType.fromDDL("a array<struct<x:int,y:int>>, m map<string,struct<y:int>>")
    merged = merge_schemas(old, new)
    assert merged.simpleString() == "struct<a:array<struct<x:int,y:int>>,m:map<string,struct<x:int,y:int>>>"


def test_unreadable_csv_values_fail_the_entity(spark, workdir):
    schema = "id int, note string, modified_at timestamp"
    good = '1,"x ""q"", y",2024-01-01T00:00:00.000000Z\n'
    for name, text in (("good", good), ("bad", good + "2,z,never\n")):  # made-up rows
        spark.createDataFrame([("id,note,modified_at\n" + text.rstrip("\n"),)], "v string").coalesce(1).write.text(f"{workdir}/raw/{name}")
    specs = {n: EntitySpec(n, fmt="csv", schema=T.StructType.fromDDL(schema)) for n in ("good", "bad")}
    found = {r.entity: r for r in load_incremental(spark, f"{workdir}/raw", f"{workdir}/silver", specs=specs).collect()}
    assert (found["good"].status, found["bad"].status) == ("loaded", "failed")
    assert [r.note for r in read_table(spark, f"{workdir}/silver/good").collect()] == ['x "q", y']


def test_codes_and_copies_are_compared_exactly(spark):
    codes = spark.createDataFrame([("USD",), ("USD\n",), ("usd",), (None,)], "c string")
    assert [r[0] for r in codes.select(is_clean_code(F.col("c"))).collect()] == [True, False, False, False]
    copies = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, None, "y"), (2, None, "y")], "id int, a string, b string")
    assert [tuple(r) for r in exact_duplicates(copies, ["id"]).collect()] == [(2, 2)]
