"""Raw-zone reports over a file listing ``(path, length, modification_time)``,
and the configuration and control tables that refer to its entities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import EPOCH, UTC, instant_lit
from tidemark.operators.profile import increment_stats as _increment_stats
from tidemark.plans import config as cfg
from tidemark.reports import CHANGE_FEEDS, export_table
from tidemark.reports.profiles import stored_marks
from tidemark.sources import listing, schemas

# Instant at which due_entities decides which configured entities need a refresh.
DUE_AS_OF = datetime(2024, 6, 1, tzinfo=UTC)


def entity_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Entity folders of the listed raw zone with file counts, bytes and latest file time."""
    return listing.entity_inventory(export_table(spark, root, "landing_files"))


def files_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files, data files and bytes per entity folder and UTC day of arrival."""
    return listing.files_by_day(export_table(spark, root, "landing_files"))


def stale_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Slot-folder data files modified more than a day before their slot."""
    return listing.stale_files(export_table(spark, root, "landing_files"))


def watermark_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored mark of every listed entity; the epoch when there is none or it is NULL.

    The join is on exact names with one row per entity on each side.
    """
    entities = entity_inventory(spark, root).select("entity")
    marks = export_table(spark, root, "control_state").select("entity", "last_watermark")
    return entities.join(marks, "entity", "left").select(
        "entity", F.coalesce(F.col("last_watermark"), instant_lit(EPOCH)).alias("watermark")
    )


def configured_entity_selection(spark: SparkSession, root: str) -> DataFrame:
    """Active configured entities that exist as folders in the listed raw zone."""
    config = export_table(spark, root, "entity_config")
    return cfg.configured_entities(config, entity_inventory(spark, root)).select(
        "entity_name", "target_schema", "target_table", "incremental_load", "incremental_field"
    )


def due_entities(spark: SparkSession, root: str, as_of=DUE_AS_OF) -> DataFrame:
    """Active configured entities due for a refresh at ``as_of``."""
    return cfg.due_entities(export_table(spark, root, "entity_config"), as_of).select(
        "entity_name", "refresh_frequency", "last_processed_timestamp", "next_due"
    )


def target_routing(spark: SparkSession, root: str) -> DataFrame:
    """Silver path of every configured entity, flagging paths shared by several."""
    return cfg.target_routing(export_table(spark, root, "entity_config"))


def custom_incremental_column(spark: SparkSession, root: str) -> DataFrame:
    """Increment size and maximum on each change feed's configured change column."""
    config = export_table(spark, root, "entity_config")
    rows = (
        config.filter(F.coalesce(F.col("incremental_load"), F.lit(False)))
        .filter(F.col("entity_name").isin(list(CHANGE_FEEDS)))
        .select("entity_name", "incremental_field")
        .collect()
    )
    marks = stored_marks(spark, root)
    parts = []
    for r in rows:
        name, field = r["entity_name"], r["incremental_field"]
        df = export_table(spark, root, name)
        if field is None or field not in df.columns:
            parts.append(
                spark.createDataFrame([(name, field)], "entity_name string, incremental_field string").select(
                    "entity_name",
                    "incremental_field",
                    F.lit("failed").alias("status"),
                    F.lit(None).cast("long").alias("rows"),
                    F.lit(None).cast("timestamp").alias("max_value"),
                )
            )
            continue
        parts.append(
            _increment_stats(df, field, marks.get(name, EPOCH)).select(
                F.lit(name).alias("entity_name"),
                F.lit(field).alias("incremental_field"),
                F.lit("ok").alias("status"),
                "rows",
                F.col("new_watermark").alias("max_value"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "entity_name string, incremental_field string, status string, rows long, max_value timestamp"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Whether each schema file makes its entity declared, inferred or failed."""
    return schemas.schema_resolution(export_table(spark, root, "schema_files"))


def mark_vs_data_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored marks checked against the raw data they refer to.

    status: 'never_loaded' (NULL mark), 'no_raw_folder' (the entity is not in
    the listed raw zone), 'ahead_of_data' (the mark lies after the newest dated
    change, so nothing will load until data passes it) or 'ok'.
    """
    present = entity_inventory(spark, root).select("entity", F.lit(True).alias("_present"))
    latest = None
    for e in CHANGE_FEEDS:
        part = (
            export_table(spark, root, e)
            .filter(F.col("modified_at") > instant_lit(EPOCH))
            .agg(F.max("modified_at").alias("latest_change"))
            .select(F.lit(e).alias("entity"), "latest_change")
        )
        latest = part if latest is None else latest.unionByName(part)
    marks = export_table(spark, root, "control_state").select("entity", F.col("last_watermark").alias("stored_mark"))
    joined = marks.join(present, "entity", "left").join(latest, "entity", "left")
    status = (
        F.when(F.col("stored_mark").isNull(), F.lit("never_loaded"))
        .when(F.col("_present").isNull(), F.lit("no_raw_folder"))
        .when(F.col("stored_mark") > F.col("latest_change"), F.lit("ahead_of_data"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("entity", "stored_mark", "latest_change", status.alias("status"))
