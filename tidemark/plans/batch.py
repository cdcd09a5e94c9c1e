"""Incremental batch load: each entity's rows changed after its stored mark.

For every entity folder of the raw zone:

1. look up the stored mark (the epoch when there is none or it is NULL);
2. resolve its schema file (declared, inferred or failed);
3. read the folder and keep rows whose change column is strictly later than
   the mark; the comparison is a bare column against a literal, so Parquet
   row groups whose statistics lie at or before the mark are skipped;
4. check the increment's schema against the silver table;
5. skip everything when the increment is empty (a one-row probe that reads
   only the change column);
6. write the increment as the entity's next batch, counting rows and taking
   the new mark with ``observe`` on that single write;
7. append the new mark to the control table.

A failure anywhere in one entity is recorded in its outcome and the load goes
on with the next. Rows with a NULL change time, or one at or before the
stored mark, are not selected; they are a known limit of mark-based loading
(see :mod:`tidemark.plans.arrivals` for reports and a repair).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from dataclasses import field as default_field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import remap
from tidemark.functions.instants import EPOCH, earlier_than, is_time_type, later_than, micros_of, micros_to_instant
from tidemark.operators import control
from tidemark.operators.control import BATCH_MODE, FULL_MODE, STREAM_MODE, MarkState
from tidemark.operators.guard import run_lock, unfenced
from tidemark.operators.tables import (
    align_names,
    check_compatible,
    owned_batch,
    read_table,
    replace_table,
    table_schema,
    write_batch,
)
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
from tidemark.sources import DECLARED, FAILED as SCHEMA_FAILED, entity_path, list_entities, read_entity, resolve_schema
from tidemark.sources.inferred import recorded_schema

# Change column that batch mode reads unless an entity is configured otherwise.
DEFAULT_FIELD = "modified_at"

# Folder under the silver root for the inferred schemas of large raw folders.
RAW_SCHEMAS = "_raw_schemas"


@dataclass(frozen=True)
class EntitySpec:
    """How to load one entity. Defaults follow the raw-zone conventions."""

    name: str
    field: str = DEFAULT_FIELD
    source: str | None = None
    target: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = default_field(default_factory=dict)
    schema: T.StructType | None = None
    mapping: Mapping[str, str] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None

    def source_path(self, raw: str) -> str:
        return self.source or entity_path(raw, self.name)

    def target_path(self, silver: str) -> str:
        return self.target or f"{silver.rstrip('/')}/{self.name}"


def read_source(spark: SparkSession, raw: str, spec: EntitySpec, silver: str | None = None) -> DataFrame:
    """The entity as read from the raw zone, with its schema file applied and
    its configured mapping and transformation. With ``silver``, the schema
    inferred for a large folder is recorded there, so that the next read opens
    the footers of new files only."""
    schema = spec.schema
    if schema is None:
        resolution = resolve_schema(spark, raw, spec.name)
        if resolution.source == SCHEMA_FAILED:
            raise ValueError(f"schema file of {spec.name} is malformed: {resolution.error}")
        schema = resolution.schema if resolution.source == DECLARED else None
    if schema is None and silver is not None and spec.fmt == "parquet":
        record = f"{silver.rstrip('/')}/{RAW_SCHEMAS}/{spec.name}"
        schema = recorded_schema(spark, spec.source_path(raw), record, spec.options)
    df = read_entity(spark, spec.source_path(raw), schema, spec.fmt, spec.options)
    if spec.mapping:
        df = remap(df, spec.mapping)
    if spec.transform is not None:
        df = spec.transform(df)
    return df


def field_type(df: DataFrame, name: str) -> T.DataType:
    matches = [f for f in df.schema.fields if f.name.lower() == name.lower()]
    if not matches:
        raise ValueError(f"no change column {name!r}")
    if not is_time_type(matches[0].dataType):
        raise ValueError(f"change column {name!r} is {matches[0].dataType.simpleString()}, not a time type")
    return matches[0].dataType


def increment(df: DataFrame, field_name: str, mark, until=None) -> DataFrame:
    """Rows whose ``field_name`` is strictly later than ``mark`` (and, with
    ``until``, strictly earlier than it)."""
    dtype = field_type(df, field_name)
    out = df.filter(later_than(field_name, dtype, mark))
    if until is not None:
        out = out.filter(earlier_than(field_name, dtype, until))
    return out


def load_entity(
    spark: SparkSession,
    raw: str,
    silver: str,
    spec: EntitySpec,
    state: MarkState | None = None,
    *,
    until=None,
    after_write: Callable[[str], None] | None = None,
    processed_at=None,
    check: Callable[[], None] = unfenced,
) -> Outcome:
    """Load one entity incrementally; never raises for entity-level problems.

    ``processed_at`` is stored with the mark as the run time of a configured load.
    ``check`` is called before each commit and fails in a run that lost its lock.
    """
    state = state or control.lookup(spark, silver, [spec.name])[spec.name]
    old = state.effective_mark
    target = spec.target_path(silver)
    out = Outcome(spec.name, FAILED, old_watermark=old, target=target)
    if state.mode in (STREAM_MODE, FULL_MODE):
        out.status, out.error = REFUSED, f"entity is loaded in {state.mode} mode"
        return out
    try:
        source = read_source(spark, raw, spec, silver)
        inc = increment(source, spec.field, old, until)
        existing = table_schema(spark, target)
        check_compatible(existing, inc.schema)
        inc = align_names(inc, existing)
        if inc.select(spec.field).isEmpty():
            out.status, out.new_watermark = EMPTY, old
            return out
        dtype = field_type(inc, spec.field)
        obs = Observation(observation_name("increment", spec.name, state.next_seq))
        observed = inc.observe(
            obs, F.count(F.lit(1)).alias("rows"), F.max(micros_of(spec.field, dtype)).alias("mark")
        )
        check()
        write_batch(observed, target, owned_batch(spec.name, BATCH_MODE, state.next_seq))
        stats = obs.get
        if after_write is not None:
            after_write(spec.name)
        new_mark = micros_to_instant(stats["mark"])
        check()
        control.record(spark, silver, [(spec.name, new_mark, state.next_seq, BATCH_MODE)], processed_at=processed_at)
        out.status, out.rows_loaded, out.new_watermark, out.load_seq = LOADED, int(stats["rows"]), new_mark, state.next_seq
    except Exception as exc:
        out.status, out.error, out.new_watermark = FAILED, short_error(exc), None
    return out


def full_load_entity(
    spark: SparkSession,
    raw: str,
    silver: str,
    spec: EntitySpec,
    *,
    processed_at=None,
    check: Callable[[], None] = unfenced,
) -> Outcome:
    """Replace what the entity has in its silver table with the whole current export.

    Rows of other entities in the same table stay. An entity that is loaded
    incrementally is refused, since its mark would no longer fit the table.
    """
    target = spec.target_path(silver)
    out = Outcome(spec.name, FAILED, target=target, mode=FULL_MODE)
    state = control.lookup(spark, silver, [spec.name])[spec.name]
    if state.mode not in (None, FULL_MODE):
        out.status, out.error = REFUSED, f"entity is loaded in {state.mode} mode"
        return out
    try:
        seq = state.next_seq
        if state.mode is None:
            check()
            control.record(spark, silver, [(spec.name, state.mark_micros, seq, FULL_MODE)])
            seq += 1
        source = read_source(spark, raw, spec, silver)
        obs = Observation(observation_name("full", spec.name))
        replace_table(source.observe(obs, F.count(F.lit(1)).alias("rows")), target, spec.name, check)
        rows = int(obs.get["rows"])
        if processed_at is not None and rows:
            control.record(spark, silver, [(spec.name, state.mark_micros, seq, FULL_MODE)], processed_at=processed_at)
        out.status, out.rows_loaded = (LOADED if rows else EMPTY), rows
    except Exception as exc:
        out.error = short_error(exc)
    return out


def enable_incremental(
    spark: SparkSession, silver: str, spec: EntitySpec, check: Callable[[], None] = unfenced
) -> MarkState:
    """Go on incrementally with an entity that was loaded in full so far; return its new state.

    Its rows stay in place. Its mark becomes the latest change time among them, the
    epoch at least, so the next load takes what changed after the last full one.
    """
    state = control.lookup(spark, silver, [spec.name])[spec.name]
    if state.mode != FULL_MODE:
        raise ValueError(f"{spec.name} is not loaded in full")
    rows = read_table(spark, spec.target_path(silver), entity=spec.name)
    latest = rows.agg(F.max(micros_of(spec.field, field_type(rows, spec.field)))).collect()[0][0]
    mark = max(EPOCH, micros_to_instant(latest) or EPOCH)
    check()
    control.record(spark, silver, [(spec.name, mark, state.next_seq, BATCH_MODE)])
    return control.lookup(spark, silver, [spec.name])[spec.name]


def load_incremental(
    spark: SparkSession,
    raw: str,
    silver: str,
    entities: list[str] | None = None,
    *,
    specs: Mapping[str, EntitySpec] | None = None,
    until=None,
    after_write: Callable[[str], None] | None = None,
    lock: bool = True,
    break_lock: bool = False,
    max_parallel: int = 1,
) -> DataFrame:
    """Batch-load every entity of ``raw`` (or the given ones) into ``silver``.

    Returns the run report ``entity, status, rows_loaded, old_watermark,
    new_watermark, error, ...`` and appends it to ``<silver>/_load_reports``.
    With ``max_parallel`` > 1, up to that many entities load at once; each
    writes its own table, and their mark commits take turns.
    """
    names = list_entities(spark, raw) if entities is None else list(entities)
    specs = dict(specs or {})

    def run(check: Callable[[], None]) -> DataFrame:
        control.init_control(spark, silver)
        states = control.lookup(spark, silver, names)
        outcomes = run_each(
            names,
            lambda name: load_entity(
                spark,
                raw,
                silver,
                specs.get(name, EntitySpec(name)),
                states[name],
                until=until,
                after_write=after_write,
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
