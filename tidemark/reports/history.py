"""Change-history reports: current and past state, duplicates, version order,
unselectable change times and dangling journal references."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import UTC
from tidemark.operators import history
from tidemark.reports import export_table, per_feed

# Instant at which point_in_time_snapshot reconstructs the journal headers.
HEADERS_AS_OF = datetime(2024, 4, 1, tzinfo=UTC)


def current_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every ledger record, deleted records left out."""
    return history.current_state(export_table(spark, root, "ledger_entries"))


def point_in_time_snapshot(spark: SparkSession, root: str, as_of=HEADERS_AS_OF) -> DataFrame:
    """Journal headers as they stood at ``as_of``."""
    return history.state_as_of(export_table(spark, root, "journal_headers"), as_of)


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, per change feed."""
    return per_feed(spark, root, history.exact_duplicates)


def version_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose change time goes backwards as the version number rises."""
    return per_feed(spark, root, history.version_order_violations)


def change_time_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows no mark-based load can select (NULL or pre-epoch change time), with the reason."""
    return per_feed(
        spark,
        root,
        lambda df: history.unselectable_rows(df).select("rec_id", "row_version", "modified_at", "landed_at", "reason"),
    )


def orphan_journal_references(spark: SparkSession, root: str) -> DataFrame:
    """Journal numbers used by lines and ledger entries that no journal header has."""
    headers = export_table(spark, root, "journal_headers")
    return per_feed(
        spark,
        root,
        lambda df: history.orphan_references(df, headers, "journal_num"),
        entities=("ledger_entries", "journal_lines"),
    )
