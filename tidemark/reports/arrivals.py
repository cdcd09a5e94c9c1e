"""What a daily batch load skips, replayed from the change feeds' landing times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import arrivals
from tidemark.reports import export_table, per_feed


def late_rows_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows the daily load never takes, with the mark they met and why."""
    return arrivals.skipped_rows(export_table(spark, root, "ledger_entries")).select(
        "rec_id", "row_version", "modified_at", "landed_at", "mark_at_arrival", "reason"
    )


def batch_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per change feed: rows the stream and the daily batch put into silver, and why they differ."""
    return per_feed(spark, root, arrivals.reconcile)


def arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day of ledger entries: rows landed, loaded and skipped, and the mark after."""
    return arrivals.arrival_report(export_table(spark, root, "ledger_entries"))
