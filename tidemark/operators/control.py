"""The control table: one high-water mark per entity, stored under the silver root.

Visible shape: ``entity STRING, last_watermark TIMESTAMP``. It is kept as an
append-only Parquet log ``(entity, last_watermark, load_seq, mode,
recorded_at)``: each commit appends a row with the entity's next sequence
number, and the current mark of an entity is the value of its highest
sequence number. That is a keyed upsert (replace if matched, insert if not,
never delete, and a later write wins even when it moves the mark backwards)
without rewriting a table that other readers may be scanning.

``mode`` records which load mode ('batch' or 'stream') owns the entity, so a
switch between the two, which would skip or duplicate rows because one stores
data time and the other wall-clock time, can be refused.

``processed_at`` is the run time of a configured load, from which the entity's
next due time follows. It is stored in the same row as the mark, so the two never
disagree.

The log is partitioned by entity, so looking up the marks of the entities a
run loads reads only their folders. It lives in generations,
``_control_table/gen=<g>/entity=<e>/``: readers and writers use the newest
complete generation, and :func:`compact_control` writes the current state as
the next generation, so the files a lookup lists stay bounded however many
commits the history holds. Earlier generations are left as they are.
"""

from __future__ import annotations

import io
import threading
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.instants import EPOCH, UTC, instant_to_micros, micros_to_instant
from tidemark.operators.guard import run_lock
from tidemark.sources import fs

CONTROL_FOLDER = "_control_table"

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("last_watermark", T.TimestampType()),
        T.StructField("load_seq", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

_ROW_TYPES = {
    "last_watermark": pa.timestamp("us", "UTC"),
    "load_seq": pa.int64(),
    "mode": pa.string(),
    "recorded_at": pa.timestamp("us", "UTC"),
    "processed_at": pa.timestamp("us", "UTC"),
}

BATCH_MODE = "batch"
STREAM_MODE = "stream"
FULL_MODE = "full"


@dataclass(frozen=True)
class MarkState:
    """What the control table says about one entity."""

    entity: str
    stored: bool = False
    mark_micros: int | None = None
    load_seq: int = 0
    mode: str | None = None
    processed_micros: int | None = None

    @property
    def effective_mark(self) -> datetime:
        """The stored mark, or the epoch when there is no row or it is NULL."""
        return EPOCH if self.mark_micros is None else micros_to_instant(self.mark_micros)

    @property
    def next_seq(self) -> int:
        return self.load_seq + 1


# Written into a generation folder once it holds a complete control table.
GENERATION_MARKER = "_COMPLETE"


def control_path(silver: str) -> str:
    return f"{silver.rstrip('/')}/{CONTROL_FOLDER}"


def _generation_path(silver: str, gen: int) -> str:
    return f"{control_path(silver)}/gen={gen}"


def latest_generation(spark: SparkSession, silver: str) -> int | None:
    """Number of the newest complete generation, or None before the table exists."""
    root = control_path(silver)
    if not fs.exists(spark, root):
        return None
    gens = sorted(
        (int(e.name.split("=", 1)[1]) for e in fs.list_dir(spark, root) if e.is_dir and e.name.startswith("gen=")),
        reverse=True,
    )
    for gen in gens:
        if fs.exists(spark, f"{_generation_path(silver, gen)}/{GENERATION_MARKER}"):
            return gen
    return None


def _write_generation(silver: str, gen: int, rows: DataFrame) -> None:
    spark = rows.sparkSession
    path = _generation_path(silver, gen)
    (
        rows.select(*[F.col(f.name).cast(f.dataType) for f in CONTROL_SCHEMA.fields])
        .repartition("entity")
        .write.mode("overwrite")
        .partitionBy("entity")
        .parquet(path)
    )
    fs.write_text(spark, f"{path}/{GENERATION_MARKER}", str(gen))


def init_control(spark: SparkSession, silver: str) -> str:
    """Create an empty, typed control table unless one exists; return the folder
    of its current generation."""
    gen = latest_generation(spark, silver)
    if gen is None:
        gen = 0
        _write_generation(silver, gen, spark.createDataFrame([], CONTROL_SCHEMA))
    return _generation_path(silver, gen)


# Appends from concurrent entity loads in one process take turns: two Spark
# jobs committing into the same output folder would share its temporary area.
_APPEND_LOCK = threading.Lock()


def append_rows(silver: str, rows: DataFrame) -> None:
    """Append control rows (all :data:`CONTROL_SCHEMA` columns), a file per entity and task."""
    with _APPEND_LOCK:
        path = init_control(rows.sparkSession, silver)
        if "processed_at" not in rows.columns:
            rows = rows.withColumn("processed_at", F.lit(None).cast("timestamp"))
        (
            rows.select(*[F.col(f.name).cast(f.dataType) for f in CONTROL_SCHEMA.fields])
            .write.mode("append")
            .partitionBy("entity")
            .parquet(path)
        )


def control_log(spark: SparkSession, silver: str) -> DataFrame:
    path = init_control(spark, silver)
    return spark.read.schema(CONTROL_SCHEMA).parquet(path)


def compact_control(spark: SparkSession, silver: str) -> int:
    """Write the current state (one row per entity, sequence numbers kept) as the
    next generation and return its number. Runs under the silver root's run
    lock, so no load commits meanwhile; a compaction that fails before its
    marker is written is simply redone."""
    with run_lock(spark, silver):
        gen = latest_generation(spark, silver)
        if gen is None:
            init_control(spark, silver)
            return 0
        latest = F.max_by(F.struct(*[f.name for f in CONTROL_SCHEMA.fields if f.name != "processed_at"]), "load_seq")
        state = control_log(spark, silver).groupBy("entity").agg(latest.alias("s"), F.max("processed_at").alias("processed_at"))
        state = state.select("s.*", "processed_at")
        _write_generation(silver, gen + 1, state)
        return gen + 1


def current_state(spark: SparkSession, silver: str) -> DataFrame:
    """Latest control row per entity, and when a configured load last processed it:
    ``entity, last_watermark, load_seq, mode, processed_at``."""
    latest = F.max_by(F.struct("last_watermark", "load_seq", "mode"), "load_seq")
    return (
        control_log(spark, silver)
        .groupBy("entity")
        .agg(latest.alias("s"), F.max("processed_at").alias("processed_at"))
        .select("entity", "s.last_watermark", "s.load_seq", "s.mode", "processed_at")
    )


def control_table(spark: SparkSession, silver: str) -> DataFrame:
    """The control table as users see it: ``entity, last_watermark``."""
    return current_state(spark, silver).select("entity", "last_watermark")


def lookup(spark: SparkSession, silver: str, entities: list[str]) -> dict[str, MarkState]:
    """Current state of the given entities; unknown entities get an empty state.

    Entity names are matched with column expressions, never pasted into SQL,
    so quotes and other characters in names are harmless.
    """
    found = {
        r["entity"]: MarkState(r["entity"], True, r["micros"], int(r["load_seq"] or 0), r["mode"], r["processed"])
        for r in current_state(spark, silver)
        .filter(F.col("entity").isin(list(entities)))
        .select(
            "entity",
            F.unix_micros("last_watermark").alias("micros"),
            "load_seq",
            "mode",
            F.unix_micros("processed_at").alias("processed"),
        )
        .collect()
    }
    return {e: found.get(e, MarkState(e)) for e in entities}


class SequenceTaken(RuntimeError):
    """Another run has stored a mark with the same sequence number."""


def record(
    spark: SparkSession, silver: str, entries: list[tuple[str, object, int, str | None]], clock=None, processed_at=None
) -> None:
    """Append control rows ``(entity, mark, load_seq, mode)``.

    Each row becomes a file of its own, named by its sequence number and created
    only if there is none, so of two runs that started from one state the second
    fails. Marks go in as epoch microseconds, so no time zone touches them.
    """
    root = init_control(spark, silver)
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    recorded = instant_to_micros(clock if clock is not None else datetime.now(UTC))
    for entity, mark, seq, mode in entries:
        values = [instant_to_micros(mark), int(seq), mode, recorded, instant_to_micros(processed_at)]
        body = io.BytesIO()
        pq.write_table(pa.table([pa.array([v], t) for v, t in zip(values, _ROW_TYPES.values(), strict=True)], list(_ROW_TYPES)), body)
        if not fs.create_new(spark, f"{root}/entity={escape(entity)}/seq-{int(seq)}.parquet", body.getvalue()):
            raise SequenceTaken(f"{entity}: another run has stored mark number {seq}")


def upsert_marks(spark: SparkSession, silver: str, updates: DataFrame, mode: str | None = None) -> None:
    """Merge ``updates (entity, last_watermark)`` into the control table.

    Matched entities take the update's value, even an earlier one or NULL;
    new entities are inserted; others keep theirs. Without ``mode`` an entity
    keeps the mode that owns it. The next sequence number per entity comes from
    a join with the current state, and the rows are appended as they are joined.
    """
    init_control(spark, silver)
    current = current_state(spark, silver).select("entity", "load_seq", F.col("mode").alias("owner"))
    rows = updates.select("entity", F.col("last_watermark").cast("timestamp").alias("last_watermark")).join(current, "entity", "left")
    append_rows(
        silver,
        rows.select(
            "entity",
            "last_watermark",
            (F.coalesce("load_seq", F.lit(0)) + 1).cast("long").alias("load_seq"),
            (F.lit(mode) if mode else F.col("owner")).alias("mode"),
            F.current_timestamp().alias("recorded_at"),
        ).repartition("entity"),
    )


def seed(spark: SparkSession, silver: str, state: DataFrame) -> None:
    """Import marks kept elsewhere (``entity, last_watermark``) as sequence 0,
    owned by no mode. NULL marks are kept as NULL."""
    init_control(spark, silver)
    append_rows(
        silver,
        state.select(
            F.col("entity").cast("string").alias("entity"),
            F.col("last_watermark").cast("timestamp").alias("last_watermark"),
            F.lit(0).cast("long").alias("load_seq"),
            F.lit(None).cast("string").alias("mode"),
            F.current_timestamp().alias("recorded_at"),
        ).repartition("entity"),
    )
