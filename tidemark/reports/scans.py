"""Reads of one entity as a load sees them: declared schema, mark filter,
column mapping, ingestion stamp, and the change between full exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import remap, stamp
from tidemark.functions.instants import EPOCH, UTC
from tidemark.operators.snapshots import snapshot_diff
from tidemark.plans.batch import increment
from tidemark.reports import export_table
from tidemark.reports.profiles import stored_marks
from tidemark.sources import DECLARED, read_entity, resolve_text

# Renames applied to ledger entries on their way to silver (source name to silver name).
LEDGER_MAPPING = {
    "main_account": "account",
    "amount_mst": "amount_accounting",
    "amount_cur": "amount_transaction",
    "modified_at": "changed_at",
}

# Fixed batch time used by ingestion_stamp, standing in for the micro-batch clock.
STAMP_CLOCK = datetime(2024, 7, 1, 12, 0, tzinfo=UTC)


def declared_schema(spark: SparkSession, root: str, entity: str):
    """The declared schema of ``entity`` from the exported schema-file table, or None."""
    rows = (
        export_table(spark, root, "schema_files").filter(F.col("entity") == entity).select("content").collect()
    )
    if not rows:
        return None
    resolution = resolve_text(rows[0]["content"])
    if resolution.source == "failed":
        raise ValueError(f"schema file of {entity} is malformed: {resolution.error}")
    return resolution.schema if resolution.source == DECLARED else None


def declared_scan(spark: SparkSession, root: str, entity: str = "ledger_entries") -> DataFrame:
    """The entity read through its declared schema: declared columns only, in order and type."""
    schema = declared_schema(spark, root, entity)
    return read_entity(spark, f"{root.rstrip('/')}/{entity}.parquet", schema)


def watermark_filter(spark: SparkSession, root: str, entity: str = "ledger_entries") -> DataFrame:
    """Rows of the entity changed strictly after its stored mark."""
    mark = stored_marks(spark, root).get(entity, EPOCH)
    return increment(export_table(spark, root, entity), "modified_at", mark)


def column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries with their columns renamed for silver."""
    return remap(export_table(spark, root, "ledger_entries"), LEDGER_MAPPING)


def ingestion_stamp(spark: SparkSession, root: str, clock=STAMP_CLOCK) -> DataFrame:
    """Journal headers with the batch's ingestion time on every row."""
    return stamp(export_table(spark, root, "journal_headers"), clock)


def customer_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Customers added, removed and changed between the two full exports."""
    accounts = export_table(spark, root, "customer_accounts")
    before = accounts.filter(F.col("snapshot") == 1)
    after = accounts.filter(F.col("snapshot") == 2)
    return snapshot_diff(before, after, "account_num", ignore=("snapshot",))
