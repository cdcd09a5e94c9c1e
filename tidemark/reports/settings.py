"""What happened to the entity configuration, and which refreshes it left waiting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import UTC, instant_lit
from tidemark.operators.ordered import with_previous
from tidemark.plans.config import is_active, next_due
from tidemark.reports import export_table

SETTINGS = ["target_schema", "target_table", "refresh_frequency", "is_active", "incremental_load", "incremental_field"]

# Instant up to which overdue_refresh_report looks.
OVERDUE_AS_OF = datetime(2024, 7, 1, tzinfo=UTC)


def setting_changes(changes: DataFrame) -> DataFrame:
    """One row per save and setting that it changed; an entity that is removed loses all its settings."""
    kept = [F.when(~F.col("is_deleted"), F.col(c)).cast("string").alias(c) for c in SETTINGS]
    states = changes.select("entity_name", "changed_at", "change_id", "changed_by", *kept)
    pairs = [F.struct(F.lit(c).alias("setting"), F.col("previous")[c].alias("old_value"), F.col(c).alias("new_value")) for c in SETTINGS]
    rows = with_previous(states, "entity_name", ["changed_at", "change_id"]).withColumn("change", F.explode(F.array(*pairs)))
    return rows.where(~F.col("change.old_value").eqNullSafe(F.col("change.new_value"))).select(
        "change_id", "change.setting", "entity_name", "changed_at", "changed_by", "change.old_value", "change.new_value"
    )


def configuration_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change to the entity configuration: which setting, from what to what, when and by whom."""
    return setting_changes(export_table(spark, root, "config_changes"))


def refresh_waits(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Per entity, how often and how long it was due before ``as_of`` without being loaded.

    Each saved configuration holds until the next save. Within that span the entity
    waits from its due time on. Spans that touch are one wait; it is closed by the
    first span that begins later, so neighbours in order are all that is compared.
    """
    known = changes.where(F.col("changed_at") < instant_lit(as_of))
    saves = known.select("entity_name", "changed_at", "change_id", "is_deleted", "is_active", "refresh_frequency", "last_processed_timestamp")
    ended = with_previous(saves, "entity_name", ["changed_at", "change_id"]).where("previous is not null")
    latest = saves.groupBy("entity_name").agg(F.max_by(F.struct(*saves.columns), F.struct("changed_at", "change_id")).alias("s"))
    spans = ended.select("previous.*", F.col("changed_at").alias("ends")).unionByName(latest.select("s.*", instant_lit(as_of).alias("ends")))
    last = F.col("last_processed_timestamp")
    due = F.when(last.isNull(), F.col("changed_at")).otherwise(F.greatest("changed_at", next_due(last, F.col("refresh_frequency"))))
    due = F.when(last.isNotNull() & next_due(last, F.col("refresh_frequency")).isNull(), None).otherwise(due)
    waiting = spans.where(is_active() & ~F.col("is_deleted")).select("entity_name", due.alias("begins"), "ends").where("begins < ends")

    first = with_previous(waiting, "entity_name", ["begins"], "before").where("before is null or before.ends < begins")
    starts = first.select("entity_name", "begins", F.col("before.ends").alias("closed"))
    closed = with_previous(starts, "entity_name", ["begins"], "wait").where("wait is not null")
    final = waiting.groupBy("entity_name").agg(F.max("ends").alias("ends")).join(starts.groupBy("entity_name").agg(F.max("begins").alias("begins")), "entity_name")
    waits = closed.select("entity_name", "wait.begins", F.col("closed").alias("ends")).unionByName(final.select("entity_name", "begins", "ends"))
    length = F.unix_micros("ends") - F.unix_micros("begins")
    seconds = lambda micros: F.floor(micros / 1_000_000).cast("long")
    return waits.groupBy("entity_name").agg(
        F.count(F.lit(1)).alias("waits"),
        seconds(F.sum(length)).alias("waiting_seconds"),
        seconds(F.max(length)).alias("longest_seconds"),
        F.max(F.when(F.col("ends") == instant_lit(as_of), F.col("begins"))).alias("waiting_since"),
    )


def overdue_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """How long each configured entity stood due for a refresh before July 2024."""
    return refresh_waits(export_table(spark, root, "config_changes"), OVERDUE_AS_OF)
