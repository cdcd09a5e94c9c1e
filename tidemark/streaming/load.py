"""Run-once stream load: ingest every file of an entity folder not seen before.

For each entity:

1. refuse if the control table says that another mode owns the entity;
2. let Spark's file stream source find the files not seen before. Its
   checkpoint records every file it has handed out, so a restart reads only
   new files; ``maxFileAge`` is raised so that a new file with an old
   modification time is still read. The stream is a ``binaryFile`` stream
   that selects only each file's path, so listing opens no file;
3. in ``foreachBatch``, take the micro-batch's distinct files and read exactly
   those files as a batch: with the declared schema, or with the schema saved
   beside the checkpoint merged with the schema of these new files (read from
   their footers only). New columns are appended and the merged schema saved
   again, so later files widen silver without a restart, and a file that
   lands while a run starts can never be read with a schema that lacks its
   columns;
4. stamp rows with ``processing_time`` (one value per micro-batch);
5. write the micro-batch as silver batch ``<batch id>`` with ``overwrite``: a
   micro-batch replayed after a crash covers the same files and replaces its
   own output, which makes the sink exactly-once. Row counts come from
   ``observe`` on that single write;
6. drain what is available (``availableNow``) and stop;
7. store the run's time as the entity's mark, even when no file arrived, and
   count silver rows ingested since the previous run's time, from the counts
   noted with each micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import remap, stamp
from tidemark.functions.instants import UTC, instant_to_micros, to_instant
from tidemark.operators import control
from tidemark.operators.control import STREAM_MODE, MarkState
from tidemark.operators.guard import run_lock, unfenced
from tidemark.operators.tables import (
    SchemaConflict,
    align_names,
    check_compatible,
    merge_schemas,
    note_batch,
    owned_batch,
    rows_noted_since,
    table_exists,
    table_schema,
    write_batch,
)
from tidemark.plans.batch import EntitySpec
from tidemark.plans.outcome import (
    EMPTY,
    FAILED,
    LOADED,
    REFUSED,
    Outcome,
    observation_name,
    report_frame,
    run_each,
    short_error,
    write_report,
)
from tidemark.sources import DECLARED, FAILED as SCHEMA_FAILED, fs, list_entities, resolve_schema
from tidemark.sources.entity import escape_glob, reader_options, unescape_glob

CHECKPOINTS = "_checkpoints"

# Files are read however old their modification time is (about a century).
MAX_FILE_AGE = "36500d"


def checkpoint_dir(silver: str, entity: str) -> str:
    return f"{silver.rstrip('/')}/{CHECKPOINTS}/{entity}"


def _schema_file(silver: str, entity: str) -> str:
    return f"{checkpoint_dir(silver, entity)}/schema/schema.json"


def saved_schema(spark: SparkSession, silver: str, entity: str) -> T.StructType | None:
    path = _schema_file(silver, entity)
    if not fs.exists(spark, path):
        return None
    return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))


def save_schema(spark: SparkSession, silver: str, entity: str, schema: T.StructType) -> None:
    fs.write_text(spark, _schema_file(silver, entity), schema.json())


def file_options(source: str, fmt: str, options, *, inferred: bool) -> dict[str, str]:
    """Options to read single files of a source folder as the whole folder is read.

    ``key=value`` folders below the source become columns, unless
    ``recursiveFileLookup`` is on, which turns that off for folders too.
    """
    opts = reader_options(fmt, options, inferred=inferred)
    if str(opts.pop("recursiveFileLookup", "false")).lower() != "true":
        opts.setdefault("basePath", unescape_glob(source))
    return opts


def infer_files(spark: SparkSession, paths: list[str], source: str, fmt: str, options) -> DataFrame:
    """The given files with the schema merged over them (their footers, for Parquet)."""
    opts = file_options(source, fmt, options, inferred=True)
    return spark.read.format(fmt).options(**opts).load(paths)


def new_columns(before: T.StructType | None, after: T.StructType | None) -> list[str]:
    """Top-level columns of ``after`` that ``before`` lacks."""
    if after is None:
        return []
    have = {f.name.lower() for f in (before.fields if before is not None else [])}
    return [f.name for f in after.fields if f.name.lower() not in have]


# Fixed row shape of the binaryFile source.
_BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Options of the file listing stream (the data reader takes the others).
# ``cleanSource`` with ``sourceArchiveDir`` lets Spark archive loaded files,
# which keeps the folder each run lists from growing with history.
_LISTING_OPTIONS = {
    "basePath",
    "maxFileAge",
    "maxFilesPerTrigger",
    "recursiveFileLookup",
    "pathGlobFilter",
    "latestFirst",
    "cleanSource",
    "sourceArchiveDir",
}

# Upper bound on files per micro-batch, which bounds the file list each
# micro-batch handles on the driver (the stream source keeps one anyway).
DEFAULT_MAX_FILES_PER_TRIGGER = 20_000


def _file_path(path: str) -> str:
    """A listed file path as a reader argument, read literally."""
    return escape_glob(path)


def stream_entity(
    spark: SparkSession,
    raw: str,
    silver: str,
    spec: EntitySpec,
    state: MarkState | None = None,
    *,
    clock=None,
    max_files_per_trigger: int | None = None,
    processed_at=None,
    check: Callable[[], None] = unfenced,
) -> Outcome:
    """Run one stream load of one entity; never raises for entity-level problems.

    ``processed_at`` is stored with the mark as the run time of a configured load.
    ``check`` is called before each commit and fails in a run that lost its lock.
    """
    state = state or control.lookup(spark, silver, [spec.name])[spec.name]
    previous = state.effective_mark
    target = spec.target_path(silver)
    out = Outcome(spec.name, FAILED, old_watermark=previous, target=target, mode=STREAM_MODE)
    if state.mode not in (None, STREAM_MODE):
        out.status, out.error = REFUSED, f"entity is loaded in {state.mode} mode"
        return out
    counts: list[int] = []
    next_seq = state.next_seq

    def claim() -> None:
        """Make the entity a streamed one before its first row is written, so no batch load joins in after a failure."""
        nonlocal next_seq
        check()
        if state.mode is None and next_seq == state.next_seq:
            control.record(spark, silver, [(spec.name, state.mark_micros, next_seq, STREAM_MODE)])
            next_seq += 1

    progress = f"{checkpoint_dir(silver, spec.name)}/data"
    if state.mode == STREAM_MODE and not fs.exists(spark, progress) and table_exists(spark, target):
        # Micro-batch ids restart at zero with a new checkpoint and would
        # overwrite the table's existing batches.
        out.status, out.error = REFUSED, "silver table exists but its stream checkpoint is missing; reset both"
        return out
    try:
        declared = spec.schema
        if declared is None:
            resolution = resolve_schema(spark, raw, spec.name)
            if resolution.source == SCHEMA_FAILED:
                raise ValueError(f"schema file of {spec.name} is malformed: {resolution.error}")
            declared = resolution.schema if resolution.source == DECLARED else None
        before = saved_schema(spark, silver, spec.name)
        _run_stream(spark, raw, silver, spec, declared, clock, max_files_per_trigger, counts, claim)
        run_time = to_instant(clock) if clock is not None else datetime.now(UTC)
        check()
        rows = int(sum(counts))
        control.record(
            spark, silver, [(spec.name, run_time, next_seq, STREAM_MODE)], processed_at=processed_at if rows else None
        )
        out.status = LOADED if rows else EMPTY
        out.rows_loaded, out.new_watermark, out.load_seq = rows, run_time, next_seq
        if declared is None:
            out.added_columns = new_columns(before, saved_schema(spark, silver, spec.name)) if before else []
        out.audited_rows = rows_noted_since(spark, target, spec.name, STREAM_MODE, instant_to_micros(previous))
    except Exception as exc:
        # Micro-batches committed before the failure stay written (the
        # checkpoint will not replay them), so they are reported.
        out.status, out.error, out.rows_loaded = FAILED, short_error(exc), int(sum(counts))
    return out


def new_files(spark: SparkSession, raw: str, spec: EntitySpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the entity's files, as ``_file`` paths; none is opened."""
    source = spec.source_path(raw)
    opts = reader_options(spec.fmt, spec.options, inferred=False)
    opts.setdefault("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger or "maxFilesPerTrigger" not in opts:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
    listing = file_options(source, spec.fmt, spec.options, inferred=False) | opts
    return (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**{k: v for k, v in listing.items() if k in _LISTING_OPTIONS})
        .load(source)
        .select(F.col("path").alias("_file"))
    )


def drain(spark: SparkSession, silver: str, entity: str, files: DataFrame, write: Callable[[DataFrame, int], None]) -> None:
    """Hand the files that the entity's checkpoint has not seen to ``write``, then stop."""
    query = (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir(silver, entity)}/data")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _run_stream(spark, raw, silver, spec, declared, clock, max_files_per_trigger, counts: list[int], claim: Callable[[], None]) -> None:
    """Drain the entity's new files into silver; each micro-batch appends its row count to ``counts``."""
    source = spec.source_path(raw)
    target = spec.target_path(silver)
    read_opts = file_options(source, spec.fmt, spec.options, inferred=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A source path with escaped glob characters can list a file more than
        # once; every file is read once.
        paths = sorted({_file_path(r["_file"]) for r in batch.collect()})
        if not paths:
            return
        schema, data = declared, None
        if schema is None:
            saved = saved_schema(spark, silver, spec.name)
            inferred = infer_files(spark, paths, source, spec.fmt, spec.options)
            schema = merge_schemas(saved, inferred.schema)
            if saved is None or schema.json() != saved.json():
                save_schema(spark, silver, spec.name, schema)
            if spec.fmt == "parquet" and schema == inferred.schema:
                data = inferred  # these files have all columns, so they need not be looked up again
        if data is None:
            data = spark.read.format(spec.fmt).schema(schema).options(**read_opts).load(paths)
        if spec.mapping:
            data = remap(data, spec.mapping)
        if spec.transform is not None:
            data = spec.transform(data)
        at = instant_to_micros(clock if clock is not None else datetime.now(UTC))
        data = stamp(data, at)
        existing = table_schema(spark, target)
        check_compatible(existing, data.schema)
        obs = Observation(observation_name("stream", spec.name, batch_id))
        observed = align_names(data, existing).observe(obs, F.count(F.lit(1)).alias("rows"))
        claim()
        number = owned_batch(spec.name, STREAM_MODE, batch_id)
        write_batch(observed, target, number)
        rows = int(obs.get["rows"])
        note_batch(spark, target, number, rows, at)
        counts.append(rows)

    drain(spark, silver, spec.name, new_files(spark, raw, spec, max_files_per_trigger), write)


def unloaded_columns(spark: SparkSession, source: str, target: str, fmt: str = "parquet", options=None) -> list[str]:
    """Columns present in an entity's raw files that its silver table lacks.

    Any loader that fixes a stream's schema before it starts can lose a column
    that lands in between; this audit finds such columns after the fact by
    comparing the merged schema of the raw files with the table's.
    """
    opts = reader_options(fmt, options, inferred=True)
    raw_schema = spark.read.format(fmt).options(**opts).load(source).schema
    return new_columns(table_schema(spark, target), raw_schema)


def stream_load(
    spark: SparkSession,
    raw: str,
    silver: str,
    entities: list[str] | None = None,
    *,
    specs=None,
    clock=None,
    max_files_per_trigger: int | None = None,
    lock: bool = True,
    break_lock: bool = False,
    max_parallel: int = 1,
) -> DataFrame:
    """Stream-load every entity of ``raw`` (or the given ones) once and report each.

    With ``max_parallel`` > 1, up to that many entity streams run at once.
    """
    names = list_entities(spark, raw) if entities is None else list(entities)
    specs = dict(specs or {})

    def run(check: Callable[[], None]) -> DataFrame:
        control.init_control(spark, silver)
        states = control.lookup(spark, silver, names)
        outcomes = run_each(
            names,
            lambda name: stream_entity(
                spark,
                raw,
                silver,
                specs.get(name, EntitySpec(name)),
                states[name],
                clock=clock,
                max_files_per_trigger=max_files_per_trigger,
                check=check,
            ),
            max_parallel,
        )
        report = report_frame(spark, outcomes)
        write_report(spark, silver, report)
        return report

    if not lock:
        return run(unfenced)
    with run_lock(spark, silver, break_lock=break_lock) as held:
        return run(held.check)


__all__ = [
    "CHECKPOINTS",
    "SchemaConflict",
    "unloaded_columns",
    "checkpoint_dir",
    "merge_schemas",
    "new_columns",
    "save_schema",
    "saved_schema",
    "stream_entity",
    "stream_load",
]
