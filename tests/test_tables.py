"""Silver tables: schema checks, evolution, retries and full replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.tables import (
    SchemaConflict,
    append_batch,
    check_compatible,
    read_table,
    replace_table,
    schema_problems,
)


def test_new_columns_and_nested_fields_are_allowed_type_changes_are_not(spark):
    table = T.StructType.fromDDL("id bigint, addr struct<city:string>, tags array<string>")
    wider = T.StructType.fromDDL("ID bigint, addr struct<city:string, zip:string>, tags array<string>, amount decimal(18,2)")
    assert schema_problems(table, wider) == []
    with pytest.raises(SchemaConflict, match="id"):
        check_compatible(table, T.StructType.fromDDL("id string"))
    with pytest.raises(SchemaConflict, match="addr.city"):
        check_compatible(table, T.StructType.fromDDL("addr struct<city:int>"))
    assert schema_problems(None, T.StructType.fromDDL("ingest_batch int"))


def test_evolving_append_and_batch_retry(spark, workdir):
    target = f"{workdir}/silver/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    append_batch(spark, first, target, 1)
    second = spark.createDataFrame([(3, "c", "9.50")], "ID long, name string, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")
    )
    append_batch(spark, second, target, 2)
    append_batch(spark, second, target, 2)  # a retried batch replaces itself
    rows = sorted((r["id"], r["name"], r["amount"]) for r in read_table(spark, target).collect())
    assert [(i, n, None if a is None else str(a)) for i, n, a in rows] == [(1, "a", None), (2, "b", None), (3, "c", "9.50")]
    assert "ingest_batch" not in read_table(spark, target).columns


def test_nested_values_survive(spark, workdir):
    target = f"{workdir}/silver/n"
    df = spark.createDataFrame(
        [(1, ["x", None], {"k": "v"}, ("Oslo",)), (2, None, None, None)],
        "id long, tags array<string>, attrs map<string,string>, addr struct<city:string>",
    )
    append_batch(spark, df, target, 1)
    assert sorted(map(tuple, read_table(spark, target).collect())) == sorted(map(tuple, df.collect()))


def test_replace_table_drops_earlier_batches(spark, workdir):
    target = f"{workdir}/silver/full"
    append_batch(spark, spark.createDataFrame([(1,), (2,)], "id long"), target, 1)
    append_batch(spark, spark.createDataFrame([(3,)], "id long"), target, 2)
    replace_table(spark.createDataFrame([(9,)], "id long"), target)
    assert [r.id for r in read_table(spark, target).collect()] == [9]
