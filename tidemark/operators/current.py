"""A table of the current records, kept up to date from each load's change rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import column
from tidemark.operators.guard import unfenced
from tidemark.operators.history import DELETED, KEY, VERSION
from tidemark.operators.tables import merge_schemas, read_table, replace_table, table_schema


def current_records(spark: SparkSession, table: str, deleted: str = DELETED) -> DataFrame:
    """The records of a table that :func:`refresh_current` keeps, without the deleted ones."""
    return read_table(spark, table).where(~F.coalesce(deleted, F.lit(False)))


def refresh_current(
    changes: DataFrame, table: str, key: str = KEY, version: str = VERSION, deleted: str = DELETED, check: Callable[[], None] = unfenced
) -> dict[str, int]:
    """Bring ``table`` up to date with change rows, in any order and any number of times.

    The table keeps the highest version of every record, of deleted ones too, so an
    older version that arrives late neither replaces a newer one nor revives a
    record. It is written anew and switched in at once; until then, and if the run
    fails, readers see the table as it was.

    Returns ``rows_taken``, the records ``inserted``, ``updated`` and ``removed``, and
    ``records``, the number there are afterwards. Each side is reduced to its highest
    versions before the shuffle, and the counts come from the write itself.
    """
    spark = changes.sparkSession
    schema = merge_schemas(table_schema(spark, table), changes.schema)
    taken = Observation("taken")
    new = changes.observe(taken, F.count(F.lit(1)).alias("rows"))
    old = read_table(spark, table) if table_schema(spark, table) is not None else changes.limit(0)
    both = old.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False)), allowMissingColumns=True)
    row = F.struct(*[column(f.name) for f in schema.fields])
    # Of equal versions the one that is already there stays.
    latest = both.groupBy(key).agg(
        F.max_by(row, F.struct(version, "_old")).alias("_row"),
        F.max_by(F.struct(version, deleted), F.when(F.col("_old"), F.col(version))).alias("_before"),
        F.max("_old").alias("_known"),
    )
    was = F.col("_known") & ~F.coalesce(F.col("_before")[deleted], F.lit(False))
    now = ~F.coalesce(F.col("_row")[deleted], F.lit(False))
    seen = Observation("refreshed")
    counted = latest.observe(
        seen,
        F.count_if(now & ~was).alias("inserted"),
        F.count_if(now & was & (F.col("_row")[version] != F.col("_before")[version])).alias("updated"),
        F.count_if(was & ~now).alias("removed"),
        F.count_if(now).alias("records"),
    )
    replace_table(counted.select("_row.*"), table, check=check)
    return {"rows_taken": taken.get["rows"], **seen.get}
