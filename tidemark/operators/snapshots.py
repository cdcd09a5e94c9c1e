"""Differences between two complete exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keys added, removed or changed between two exports.

    ``change_type`` is 'added', 'removed' or 'changed'; ``changed_columns``
    lists, in table order, the columns whose values differ (NULL equals NULL,
    text compares exactly), NULL for added and removed keys. Exact copies
    within an export are merged first (map-side), then one full outer join on
    the key, which is unique within an export.
    """
    compared = [c for c in before.columns if c != key and c not in ignore]
    before = before.select(key, *compared).dropDuplicates()
    after = after.select(key, *compared).dropDuplicates()
    b = before.select(F.col(key), F.struct(*compared).alias("_b"))
    a = after.select(F.col(key), F.struct(*compared).alias("_a"))
    joined = b.join(a, key, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("_b")[c].eqNullSafe(F.col("_a")[c]), F.lit(c)) for c in compared])
    )
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return (
        joined.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(
            key,
            "change_type",
            F.when(F.col("change_type") == "changed", F.array_join(diffs, ",")).alias("changed_columns"),
        )
    )
