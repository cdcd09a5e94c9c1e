"""Replay of a raw zone in arrival order, as a daily batch load would see it.

A daily batch load that runs after each landing day keeps the rows of that
day whose change time is strictly later than the mark stored by the earlier
runs; the mark then moves to the largest change time loaded. Because the mark
only ever rises to the largest change time seen, the mark in force when day
``d`` arrives is simply

    W(d) = max(start, max change time of all rows that arrived before d)

which needs no row-by-row loop. The plan is an aggregation and a join:

1. per arrival day, the row count and the largest change time later than the
   start mark (map-side partial aggregation; one row per day);
2. a running maximum over the days (a window over a table with one row per
   calendar day, which stays small: about 365 rows per year of history);
3. a join of that day table back onto the rows, giving every row the mark it
   met and whether it loads. The day table is computed once and kept in the
   checkpoint folder; as long as it has no more days than
   :data:`BROADCAST_DAYS`, it is broadcast and no row is shuffled.

From the annotated rows come the per-arrival report, the list of rows the
daily load skips, a batch-versus-stream reconciliation and a repair that
appends the skipped versions. :func:`load_by_arrival` writes the loaded rows
and the mark after every arrival, as the daily runs would have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import column
from tidemark.functions.instants import EPOCH, instant_lit, utc_date
from tidemark.operators import control
from tidemark.operators.control import BATCH_MODE
from tidemark.operators.guard import run_lock
from tidemark.operators.tables import BATCH_COLUMN, check_compatible, contents, owned_batch, read_table, widen_saved_schema, write_batch
from tidemark.session import fixed

ARRIVAL = "arrival_date"
MARK_AT_ARRIVAL = "mark_at_arrival"
LOADS = "loads"

# Days (about 270 years) up to which the day table is broadcast: some 5 MB.
BROADCAST_DAYS = 100_000

# Rows of one arrival that go into one file.
ROWS_PER_FILE = 5_000_000


def arrival_marks(
    df: DataFrame, changed: str = "modified_at", arrived: str = "landed_at", start=EPOCH
) -> DataFrame:
    """One row per arrival day: ``arrival_date, rows_landed, mark_before, mark_after``."""
    start_lit = instant_lit(start)
    later = F.when(F.col(changed) > start_lit, F.col(changed))
    days = df.groupBy(utc_date(arrived).alias(ARRIVAL)).agg(
        F.count(F.lit(1)).alias("rows_landed"), F.max(later).alias("_day_max")
    )
    # One partition, one row per calendar day: a few hundred rows per year.
    upto = Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        ARRIVAL,
        "rows_landed",
        F.coalesce(F.max("_day_max").over(before), start_lit).alias("mark_before"),
        F.coalesce(F.max("_day_max").over(upto), start_lit).alias("mark_after"),
    )


def _broadcast(days: DataFrame) -> DataFrame:
    """A stored day table, to be broadcast if it is small."""
    return F.broadcast(days) if days.count() <= BROADCAST_DAYS else days


def annotate_arrivals(
    df: DataFrame, changed: str = "modified_at", arrived: str = "landed_at", start=EPOCH, marks: DataFrame | None = None
) -> DataFrame:
    """Every row with its arrival day, the mark it met and whether the daily load takes it.

    ``marks`` is the stored day table, if the caller has it already.
    """
    marks = marks if marks is not None else fixed(arrival_marks(df, changed, arrived, start))
    return (
        df.withColumn(ARRIVAL, utc_date(arrived))
        .join(_broadcast(marks.select(ARRIVAL, F.col("mark_before").alias(MARK_AT_ARRIVAL))), ARRIVAL)
        .withColumn(LOADS, F.coalesce(F.col(changed) > F.col(MARK_AT_ARRIVAL), F.lit(False)))
    )


def arrival_report(df: DataFrame, changed: str = "modified_at", arrived: str = "landed_at", start=EPOCH) -> DataFrame:
    """Per arrival day: rows landed, loaded and skipped, and the mark after the day's run."""
    marks = fixed(arrival_marks(df, changed, arrived, start))
    rows = annotate_arrivals(df, changed, arrived, start, marks)
    return _report(marks, rows.groupBy(ARRIVAL).agg(F.count(F.when(F.col(LOADS), 1)).alias("rows_loaded")), ARRIVAL)


def _report(marks: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    return marks.where(F.col(ARRIVAL).isNotNull()).join(loaded, key, "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0))).select(
        ARRIVAL,
        "rows_landed",
        "rows_loaded",
        (F.col("rows_landed") - F.col("rows_loaded")).alias("rows_skipped"),
        F.col("mark_after").alias("watermark_after"),
    )


def skipped_rows(df: DataFrame, changed: str = "modified_at", arrived: str = "landed_at", start=EPOCH) -> DataFrame:
    """Rows the daily load never takes, with the mark they met and why:
    'no_change_time' (NULL or at or before the epoch) or 'late'."""
    c = F.col(changed)
    no_time = c.isNull() | (c <= instant_lit(EPOCH))
    return (
        annotate_arrivals(df, changed, arrived, start)
        .filter(~F.col(LOADS))
        .withColumn("reason", F.when(no_time, F.lit("no_change_time")).otherwise(F.lit("late")))
    )


def reconcile(df: DataFrame, changed: str = "modified_at", arrived: str = "landed_at", start=EPOCH) -> DataFrame:
    """What a stream load (every row) and the daily batch load put into silver."""
    c = F.col(changed)
    no_time = c.isNull() | (c <= instant_lit(EPOCH))
    skipped = ~F.col(LOADS)
    return annotate_arrivals(df, changed, arrived, start).agg(
        F.count(F.lit(1)).alias("stream_rows"),
        F.count(F.when(F.col(LOADS), 1)).alias("batch_rows"),
        F.count(F.when(skipped & ~no_time, 1)).alias("missed_late"),
        F.count(F.when(skipped & no_time, 1)).alias("missed_no_time"),
    )


def load_by_arrival(
    spark: SparkSession,
    df: DataFrame,
    silver: str,
    entity: str,
    changed: str = "modified_at",
    arrived: str = "landed_at",
) -> DataFrame:
    """Write what the daily batch loads would have written, in one pass.

    Arrival ``i`` (in date order) becomes batch ``seq + i`` of the silver
    table, ``seq`` being the entity's last sequence number, and the mark after
    every arrival is appended to the control table with that sequence number.
    Silver partitions are replaced dynamically, so a rerun replaces its own
    batches. The raw rows are read twice: for the day table and for the write.
    Returns the per-arrival report, with loaded rows as counted in silver.
    """
    with run_lock(spark, silver) as held:
        state = control.lookup(spark, silver, [entity])[entity]
        if state.mode not in (None, BATCH_MODE):
            raise ValueError(f"{entity} is loaded in {state.mode} mode")
        start = state.effective_mark
        target = f"{silver.rstrip('/')}/{entity}"
        if f"{BATCH_COLUMN}={owned_batch(entity, BATCH_MODE, state.next_seq)}" in contents(spark, target).replaced:
            raise ValueError(f"{target} was compacted with an unfinished replay in it")
        widen_saved_schema(spark, target, df.schema)
        marks = arrival_marks(df, changed, arrived, start)
        seq = (F.row_number().over(Window.orderBy(ARRIVAL)) + F.lit(state.load_seq)).cast("long")
        batch = (F.col("load_seq") + F.lit(owned_batch(entity, BATCH_MODE, 0))).alias(BATCH_COLUMN)
        numbered = fixed(marks.withColumn("load_seq", seq).select("*", batch))
        files = F.ceil(F.col("rows_landed") / ROWS_PER_FILE).alias("_files")
        # One join gives each row both the mark it met and its arrival's batch number.
        loaded = (
            df.withColumn(ARRIVAL, utc_date(arrived))
            .join(_broadcast(numbered.select(ARRIVAL, "mark_before", BATCH_COLUMN, files)), ARRIVAL)
            .filter(F.col(changed) > F.col("mark_before"))
            .withColumn("_file", F.pmod(F.xxhash64(*[column(c) for c in df.columns]), "_files"))
            .drop(ARRIVAL, "mark_before", "_files")
        )
        held.check()
        # A day holding a large share of the rows is split over several tasks, and
        # each batch still gets few files.
        (
            loaded.repartition(BATCH_COLUMN, "_file")
            .drop("_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(target)
        )
        held.check()
        control.append_rows(
            silver,
            numbered.select(
                F.lit(entity).alias("entity"),
                F.col("mark_after").alias("last_watermark"),
                "load_seq",
                F.lit(BATCH_MODE).alias("mode"),
                F.current_timestamp().alias("recorded_at"),
            ).coalesce(1),
        )
        written = spark.read.schema(f"{BATCH_COLUMN} long").parquet(target).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows_loaded"))
        return _report(numbered, written, BATCH_COLUMN)


def missing_versions(
    raw: DataFrame, silver: DataFrame, ids: tuple[str, ...] = ("rec_id", "row_version"), changed: str = "modified_at"
) -> DataFrame:
    """Dated raw versions that silver lacks, each once.

    Both sides are reduced to distinct version identifiers by map-side partial
    aggregation before the anti-join, so copies of a version never pile up in
    one task; both aggregations and the join share one hash partitioning.
    """
    dated = raw.filter(F.col(changed) > instant_lit(EPOCH)).dropDuplicates(list(ids))
    return dated.join(silver.select(*ids).distinct(), list(ids), "left_anti")


def repair_missing_versions(
    spark: SparkSession,
    raw: DataFrame,
    silver: str,
    entity: str,
    ids: tuple[str, ...] = ("rec_id", "row_version"),
    changed: str = "modified_at",
    after_write=None,
) -> DataFrame:
    """Append the dated versions silver lacks as their own batch; the mark stays.

    The missing rows are staged first and then written as the batch, so the
    silver table is never read by the plan that writes into it. Silver is
    compared without the batch being written, so a rerun after a crash
    between the write and the commit rebuilds the same batch.
    """
    target = f"{silver.rstrip('/')}/{entity}"
    target = f"{silver.rstrip('/')}/{entity}"
    with run_lock(spark, silver) as held:
        state = control.lookup(spark, silver, [entity])[entity]
        if state.mode not in (None, BATCH_MODE):
            raise ValueError(f"{entity} is loaded in {state.mode} mode")
        batch = owned_batch(entity, "repair", state.next_seq)
        current = read_table(spark, target, without_batch=batch)
        missing = missing_versions(raw, current, ids, changed)
        check_compatible(current.schema, missing.schema)
        staging = f"{silver.rstrip('/')}/_repairs/{entity}/{BATCH_COLUMN}={batch}"
        missing.write.mode("overwrite").parquet(staging)
        held.check()
        write_batch(spark.read.parquet(staging), target, batch)
        if after_write is not None:
            after_write(entity)
        held.check()
        control.record(spark, silver, [(entity, state.mark_micros, state.next_seq, state.mode or BATCH_MODE)])
        return spark.read.parquet(f"{target}/{BATCH_COLUMN}={batch}")
