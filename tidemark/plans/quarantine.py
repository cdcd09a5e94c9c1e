"""Quarantine of rows that no mark-based load can ever select.

A row whose change time is NULL, or at or before the epoch, never passes a
high-water-mark filter, even on an entity's first load. Such rows are copied
to ``<silver>/_quarantine/entity=<name>/`` with the reason ('null' or
'pre_epoch'), so they can be inspected or repaired. The raw zone and the
normal load are untouched: quarantining is a separate read of the entity
whose filter Parquet evaluates at the scan.

Each run replaces the quarantine snapshot of the entities it covers (dynamic
partition overwrite), so reruns never duplicate rows.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.guard import run_lock
from tidemark.operators.history import unselectable_rows
from tidemark.plans.batch import DEFAULT_FIELD, EntitySpec, read_source
from tidemark.plans.outcome import observation_name, run_each
from tidemark.sources import list_entities

QUARANTINE_FOLDER = "_quarantine"


def quarantine_path(silver: str) -> str:
    return f"{silver.rstrip('/')}/{QUARANTINE_FOLDER}"


def quarantine_entity(spark: SparkSession, raw: str, silver: str, spec: EntitySpec) -> int:
    """Replace the quarantine snapshot of one entity; return its row count."""
    rows = unselectable_rows(read_source(spark, raw, spec), spec.field)
    obs = Observation(observation_name("quarantine", spec.name))
    (
        rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .parquet(f"{quarantine_path(silver)}/entity={quote(spec.name)}")
    )
    return int(obs.get["rows"])


def quarantine_change_times(
    spark: SparkSession,
    raw: str,
    silver: str,
    entities: list[str] | None = None,
    *,
    field: str = DEFAULT_FIELD,
    max_parallel: int = 1,
) -> dict[str, int]:
    """Quarantine the unselectable rows of every entity (or the given ones)."""
    names = list_entities(spark, raw) if entities is None else list(entities)
    with run_lock(spark, silver):
        counts = run_each(
            names, lambda name: quarantine_entity(spark, raw, silver, EntitySpec(name, field=field)), max_parallel
        )
    return dict(zip(names, counts))


def read_quarantine(spark: SparkSession, silver: str) -> DataFrame:
    """The quarantined rows of all entities, with the columns of all and ``entity`` as text."""
    rows = spark.read.option("mergeSchema", "true").parquet(quarantine_path(silver))
    return rows.withColumn("entity", F.col("entity").cast("string"))
