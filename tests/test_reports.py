"""Reporting jobs against their reference SQL, on the small tables and on the odd ones
(NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tidemark.reports import arrivals, history, ledger, profiles, reference_sql, scans, settings, zone

JOBS = {
    "current_state_snapshot": history.current_state_snapshot,
    "point_in_time_snapshot": history.point_in_time_snapshot,
    "exact_duplicate_report": history.exact_duplicate_report,
    "version_order_check": history.version_order_check,
    "change_time_quarantine": history.change_time_quarantine,
    "orphan_journal_references": history.orphan_journal_references,
    "hot_account_detection": profiles.hot_account_detection,
    "column_profile": profiles.column_profile,
    "currency_code_check": profiles.currency_code_check,
    "entity_freshness": profiles.entity_freshness,
    "increment_stats": profiles.increment_stats,
    "entity_inventory": zone.entity_inventory,
    "files_by_day": zone.files_by_day,
    "stale_file_listing": zone.stale_file_listing,
    "watermark_lookup": zone.watermark_lookup,
    "configured_entity_selection": zone.configured_entity_selection,
    "due_entities": zone.due_entities,
    "target_routing": zone.target_routing,
    "custom_incremental_column": zone.custom_incremental_column,
    "schema_resolution": zone.schema_resolution,
    "declared_scan": scans.declared_scan,
    "watermark_filter": scans.watermark_filter,
    "column_mapping": scans.column_mapping,
    "ingestion_stamp": scans.ingestion_stamp,
    "customer_snapshot_diff": scans.customer_snapshot_diff,
    "late_rows_skipped": arrivals.late_rows_skipped,
    "mark_vs_data_check": zone.mark_vs_data_check,
    "daily_change_volume": profiles.daily_change_volume,
    "batch_stream_reconciliation": arrivals.batch_stream_reconciliation,
    "record_validity_periods": ledger.record_validity_periods,
    "monthly_trial_balance": ledger.monthly_trial_balance,
    "posted_journal_lines": ledger.posted_journal_lines,
    "receivables_aging": ledger.receivables_aging,
    "configuration_change_history": settings.configuration_change_history,
    "overdue_refresh_report": settings.overdue_refresh_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables_dir, name):
    con = duck(tables_dir)
    assert_same(JOBS[name](spark, tables_dir), con, reference_sql(name))
