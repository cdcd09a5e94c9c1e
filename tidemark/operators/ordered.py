"""Neighbours in an order, and joins on keys that some rows share very often.

Both keep a key that holds a large share of all rows from ending up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import column
from tidemark.session import fixed

# Rows of one key that a join leaves in a single task.
ROWS_PER_TASK = 1_000_000


def with_previous(df: DataFrame, key: str, order: list[str], name: str = "previous") -> DataFrame:
    """Each row with the row before it that has the same ``key``, as a struct; NULL for the first.

    Rows are split over the tasks by ranges of key and order, so a key with many
    rows takes several tasks. A task's first row is compared with the last row of
    the task before, from a table with one row per task.
    """
    ranged = fixed(df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    row = F.struct(*[column(c) for c in df.columns])
    lasts = ranged.groupBy("_part").agg(F.max_by(row, F.struct(key, *order)).alias("_last"))
    carried = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_part").orderBy(key, *order)), F.col("_carry"))
    joined = ranged.join(F.broadcast(carried), "_part", "left").withColumn("_before", before)
    same = F.col("_before")[key].eqNullSafe(column(key))
    return joined.select(*[column(c) for c in df.columns], F.when(same, F.col("_before")).alias(name))


def join_spread(
    rows: DataFrame, details: DataFrame, key: str, by: str, sizes: DataFrame, how: str = "inner", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``rows`` with the ``details`` of their key, which has one row there at most.

    ``sizes`` is any table that shows how often each key occurs in ``rows``, such as
    the table they come from. Keys with more than ``rows_per_task`` rows are dealt over
    several tasks by the column ``by``, and their details are copied to each; there
    are few such keys, however large the tables. Rows without a key are dealt out too.
    """
    hot = fixed(
        sizes.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("_tasks")).where("_tasks > 1").where(F.col(key).isNotNull())
    )
    place = F.xxhash64(by)
    share = F.when(F.col(key).isNull(), place).otherwise(F.pmod(place, F.coalesce("_tasks", F.lit(1)))).alias("_share")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_tasks", F.lit(1)).cast("long") - 1)).alias("_share")
    left = rows.join(F.broadcast(hot), key, "left").select(*rows.columns, share)
    right = details.join(F.broadcast(hot), key, "left").select(*details.columns, copies)
    return left.join(right, [key, "_share"], how).drop("_share")

