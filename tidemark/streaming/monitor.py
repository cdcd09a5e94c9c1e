"""Streaming monitor of arriving change rows per entity and landing hour.

Each entity folder is read as a file stream with only the two time columns
it needs (Parquet prunes every other column). The streams are unioned and
aggregated by ``(entity, landing hour)`` in one stateful query. State holds
one row per entity and hour, so it grows with elapsed time, not with data
volume, and no watermark is needed that could drop a late file's rows.

The query runs in update mode: every micro-batch emits the groups it changed
with their running totals, and ``foreachBatch`` appends them tagged with the
batch id. The current result is the latest emitted row of each group, read by
:func:`monitor_result`. Appending with the batch id makes a replayed
micro-batch harmless: it re-emits the same totals under the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.instants import EPOCH, instant_lit, seconds_between, utc_hour
from tidemark.sources.entity import entity_path

LATE_AFTER_SECONDS = 24 * 3600

_MAX_FILE_AGE = "36500d"


def _entity_stream(spark: SparkSession, raw: str, entity: str, changed: str, arrived: str, options) -> DataFrame:
    schema = T.StructType([T.StructField(changed, T.TimestampType()), T.StructField(arrived, T.TimestampType())])
    opts = {"maxFileAge": _MAX_FILE_AGE, **dict(options or {})}
    return (
        spark.readStream.schema(schema)
        .options(**opts)
        .parquet(entity_path(raw, entity))
        .select(F.lit(entity).alias("entity"), changed, arrived)
    )


def arrival_counts(rows: DataFrame, changed: str = "modified_at", arrived: str = "landed_at") -> DataFrame:
    """Aggregation of arriving rows per entity and UTC landing hour (batch or streaming input)."""
    c, a = F.col(changed), F.col(arrived)
    lag = seconds_between(changed, arrived)
    late = F.unix_micros(a) - F.unix_micros(c) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    dated = c > instant_lit(EPOCH)
    return rows.groupBy("entity", utc_hour(a).alias("landing_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(c.isNull() | ~dated, 1)).alias("no_change_time"),
        F.max(F.when(dated, lag)).alias("max_lag_seconds"),
    )


def run_arrival_monitor(
    spark: SparkSession,
    raw: str,
    out: str,
    entities: list[str],
    *,
    changed: str = "modified_at",
    arrived: str = "landed_at",
    options=None,
) -> None:
    """Drain the entity folders' new files into the monitor and stop (run-once)."""
    streams = [_entity_stream(spark, raw, e, changed, arrived, options) for e in entities]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    counts = arrival_counts(rows, changed, arrived)
    updates = f"{out.rstrip('/')}/updates"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def monitor_result(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: the latest emitted row of every (entity, landing hour)."""
    updates = spark.read.parquet(f"{out.rstrip('/')}/updates")
    latest = F.max_by(F.struct("rows", "late_rows", "no_change_time", "max_lag_seconds"), "batch_id")
    return (
        updates.groupBy("entity", "landing_hour")
        .agg(latest.alias("s"))
        .select(
            "entity",
            "landing_hour",
            "s.rows",
            "s.late_rows",
            "s.no_change_time",
            F.col("s.max_lag_seconds").cast("long").alias("max_lag_seconds"),
        )
    )
