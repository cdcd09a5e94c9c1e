"""Configuration-driven loading from an entity configuration table.

The configuration table has one row per entity: ``entity_name,
target_schema, target_table, refresh_frequency, last_processed_timestamp,
is_active, incremental_load, incremental_field``. It decides which entities
load (active, present in the raw zone, and due), where their data goes
(``<silver>/<target_schema>/<target_table>``), and how: incrementally on the
configured change column, or as a full replacement.

The table is small and hand-kept, so the selection logic runs as Spark
expressions and only the handful of selected rows reach the driver to drive
the per-entity loads.

Runs never change the configuration table. When an entity was last processed is
stored in the control table, in the same row as its mark, and counts together
with the configuration's own ``last_processed_timestamp``, whichever is later. So
a schedule only has to start runs; marks and due times carry over between them.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.instants import instant_lit, utc_date
from tidemark.operators import control
from tidemark.operators.control import FULL_MODE
from tidemark.operators.guard import run_lock
from tidemark.plans.batch import DEFAULT_FIELD, EntitySpec, enable_incremental, full_load_entity, load_entity
from tidemark.plans.outcome import FAILED, LOADED, MISSING, Outcome, report_frame, run_each, short_error, write_report
from tidemark.sources import fs
from tidemark.sources.listing import list_entities

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR

# Literal placeholder for the silver root in reported target paths.
SILVER_PLACEHOLDER = "<silver>"

# Subfolder holding the latest complete export of a full-load entity, if the
# entity folder keeps more than one export.
CURRENT_EXPORT = "current"


def is_active() -> Column:
    return F.coalesce(F.col("is_active"), F.lit(False))


def active_entities(config: DataFrame) -> DataFrame:
    return config.filter(is_active())


def configured_entities(config: DataFrame, inventory: DataFrame) -> DataFrame:
    """Active configuration rows whose entity exists in the raw zone (exact name match)."""
    present = inventory.select(F.col("entity").alias("entity_name")).distinct()
    return active_entities(config).join(present, "entity_name", "left_semi")


def next_due(last: Column, frequency: Column) -> Column:
    """``last`` plus one refresh period, in UTC; NULL for an unknown frequency.

    Hours, days and weeks are fixed lengths; a month is a calendar month of the
    UTC date (clamped at month end), keeping the time of day.
    """
    freq = F.lower(F.trim(frequency))
    micros = F.unix_micros(last)
    day = utc_date(last)
    time_of_day = micros - F.unix_date(day).cast("long") * F.lit(_DAY)
    monthly = F.unix_date(F.add_months(day, 1)).cast("long") * F.lit(_DAY) + time_of_day
    return (
        F.when(freq == "hourly", F.timestamp_micros(micros + F.lit(_HOUR)))
        .when(freq == "daily", F.timestamp_micros(micros + F.lit(_DAY)))
        .when(freq == "weekly", F.timestamp_micros(micros + F.lit(7 * _DAY)))
        .when(freq == "monthly", F.timestamp_micros(monthly))
    )


def due_entities(config: DataFrame, as_of) -> DataFrame:
    """Active rows due at ``as_of``: never processed, or last run plus one period at or before it."""
    nd = next_due(F.col("last_processed_timestamp"), F.col("refresh_frequency"))
    due = F.col("last_processed_timestamp").isNull() | (nd <= instant_lit(as_of))
    return active_entities(config).withColumn("next_due", nd).filter(F.coalesce(due, F.lit(False)))


def target_routing(config: DataFrame, silver: str = SILVER_PLACEHOLDER) -> DataFrame:
    """Target path of every configured entity, and whether another entity shares it."""
    path = F.concat(F.lit(silver.rstrip("/") + "/"), F.col("target_schema"), F.lit("/"), F.col("target_table"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("target_path")) > 1
    return config.withColumn("target_path", path).select(
        "entity_name", "target_path", (F.col("target_path").isNotNull() & shared).alias("target_shared")
    )


def _full_load_source(spark: SparkSession, raw: str, entity: str) -> str:
    folder = f"{raw.rstrip('/')}/{entity}"
    current = f"{folder}/{CURRENT_EXPORT}"
    return current if fs.is_dir(spark, current) else folder


def with_run_times(config: DataFrame, processed: DataFrame) -> DataFrame:
    """The configuration with the run times ``(entity, processed_at)`` that loads have stored since."""
    later = processed.select(F.col("entity").alias("entity_name"), "processed_at")
    latest = F.greatest("last_processed_timestamp", "processed_at").alias("last_processed_timestamp")
    columns = [latest if c == "last_processed_timestamp" else F.col(c) for c in config.columns]
    return config.join(F.broadcast(later), "entity_name", "left").select(*columns)  # both have a row per entity


def _location(path: str) -> tuple[str, str]:
    parts = urlparse(path)
    return parts.netloc, unquote(parts.path).rstrip("/")


def _refuse_own_source(config: DataFrame, out: str) -> None:
    """Spark cannot replace a table that the same plan reads; trying would destroy it."""
    host, folder = _location(out)
    for file in config.inputFiles():
        source_host, source = _location(file)
        if source_host == host and (source == folder or source.startswith(folder + "/")):
            raise ValueError(f"{out} is the configuration being read; write the updated one elsewhere")


def config_driven_load(
    spark: SparkSession,
    raw: str,
    silver: str,
    config: DataFrame,
    as_of,
    *,
    config_out: str | None = None,
    entities: list[str] | None = None,
    stream: bool = False,
    clock=None,
    max_parallel: int = 1,
    break_lock: bool = False,
) -> DataFrame:
    """Load the active, due entities as configured and report each.

    Report: ``entity_name, target, load_type, status, rows_loaded, new_mark,
    error``. ``new_mark`` is the mark of an incremental entity after the run.
    Loaded entities get ``as_of`` as their last run time, together with their mark
    in the control table; other outcomes change neither. A configured entity
    without a raw folder is reported as 'missing'; a failing one as 'failed'; the
    others still load. An entity that was loaded in full and is now configured as
    incremental goes on from the latest change time in its table.

    With ``max_parallel`` > 1, up to that many entities load at once. With
    ``entities``, only those of them that are due load. With ``stream``,
    incremental entities take the files not seen before instead of the rows past
    their mark, stamped with ``clock`` (default: now). ``config_out`` names a folder
    for a copy of the configuration with the new run times. The run holds the silver
    root's lock, and its outcomes with their errors are added to the run reports.
    """
    if config_out is not None:
        _refuse_own_source(config, config_out)
    with run_lock(spark, silver, break_lock=break_lock) as held:
        control.init_control(spark, silver)
        timed = with_run_times(config, control.current_state(spark, silver))
        report = _load_due(spark, raw, silver, timed, as_of, entities, stream, clock, max_parallel, held.check)
        if config_out is not None:
            with_run_times(config, control.current_state(spark, silver)).write.mode("overwrite").parquet(config_out)
        return report


_REPORT = (
    "entity_name string, target string, load_type string, status string, rows_loaded long, new_micros long, error string"
)


def _load_due(spark, raw, silver, config, as_of, entities, stream, clock, max_parallel, check) -> DataFrame:
    from tidemark.streaming.load import stream_entity  # that module builds on this package

    selected = [r for r in due_entities(config, as_of).collect() if entities is None or r["entity_name"] in entities]
    present = set(list_entities(spark, raw))
    names = [r["entity_name"] for r in selected]
    states = control.lookup(spark, silver, names)
    by_name = {r["entity_name"]: r for r in selected}

    def load(name: str) -> Outcome:
        r = by_name[name]
        path = f"{silver.rstrip('/')}/{r['target_schema']}/{r['target_table']}"
        common = {"processed_at": as_of, "check": check}
        if name not in present:
            return Outcome(name, MISSING, target=path)
        if not r["incremental_load"]:
            spec = EntitySpec(name, source=_full_load_source(spark, raw, name), target=path)
            return full_load_entity(spark, raw, silver, spec, **common)
        spec, state = EntitySpec(name, field=r["incremental_field"] or DEFAULT_FIELD, target=path), states[name]
        if stream:
            return stream_entity(spark, raw, silver, spec, state, clock=clock, **common)
        try:
            state = enable_incremental(spark, silver, spec, check) if state.mode == FULL_MODE else state
        except Exception as exc:
            return Outcome(name, FAILED, error=short_error(exc), target=path)
        return load_entity(spark, raw, silver, spec, state, **common)

    outcomes = run_each(names, load, max_parallel)
    write_report(spark, silver, report_frame(spark, outcomes))
    marks = control.lookup(spark, silver, names)
    rows = []
    for out in outcomes:
        r = by_name[out.entity]
        incremental = bool(r["incremental_load"])
        rows.append((
            out.entity,
            f"{r['target_schema']}/{r['target_table']}",
            "incremental" if incremental else "full",
            out.status,
            out.rows_loaded if out.status == LOADED else 0,
            (marks[out.entity].mark_micros or 0) if incremental else None,
            out.error,
        ))
    report = spark.createDataFrame(rows, _REPORT)
    return report.withColumn("new_micros", F.timestamp_micros("new_micros")).withColumnRenamed("new_micros", "new_mark")
