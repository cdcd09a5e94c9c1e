"""Profiles of the change feeds: fill, volume, skew, lag, freshness and code quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import EPOCH, UTC, instant_lit, micros_to_instant, utc_date
from tidemark.operators import profile
from tidemark.reports import CHANGE_FEEDS, export_table, per_feed

# Instant at which entity_freshness measures the age of each feed.
FRESHNESS_AS_OF = datetime(2024, 10, 1, tzinfo=UTC)

# Share of ledger rows from which a main account counts as hot.
HOT_ACCOUNT_SHARE = 0.05


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and column: rows, NULL rows, and when the column first carries values."""
    return per_feed(spark, root, profile.column_profile)


def approx_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct records per feed and company."""
    return per_feed(spark, root, lambda df: profile.approx_distinct(df, ["company"], "rec_id"))


def hot_account_detection(spark: SparkSession, root: str, min_share: float = HOT_ACCOUNT_SHARE) -> DataFrame:
    """Main accounts holding at least ``min_share`` of the ledger rows."""
    return profile.heavy_hitters(export_table(spark, root, "ledger_entries"), "main_account", min_share)


def landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 of seconds from change to landing, per feed."""
    return per_feed(spark, root, profile.lag_quantiles)


def currency_code_check(spark: SparkSession, root: str) -> DataFrame:
    """Currency values that are not clean three-letter codes, per feed."""
    return per_feed(spark, root, profile.unclean_codes, entities=("ledger_entries", "journal_lines"))


def entity_freshness(spark: SparkSession, root: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Latest change and landing per feed, and the change's age in hours at ``as_of``."""
    return per_feed(spark, root, lambda df: profile.freshness(df, as_of))


def stored_marks(spark: SparkSession, root: str) -> dict[str, datetime]:
    """Effective marks from an exported control table (epoch for NULL); a few rows."""
    rows = export_table(spark, root, "control_state").select(
        "entity", F.unix_micros("last_watermark").alias("micros")
    ).collect()
    return {r["entity"]: (EPOCH if r["micros"] is None else micros_to_instant(r["micros"])) for r in rows}


def increment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and new mark of each feed's increment past its stored mark."""
    marks = stored_marks(spark, root)
    parts = [
        profile.increment_stats(export_table(spark, root, e), "modified_at", marks.get(e, EPOCH)).select(
            F.lit(e).alias("entity"), "rows", "new_watermark", "has_new_rows"
        )
        for e in CHANGE_FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Dated changes per feed and UTC day of change, with deletes, for sizing backfill chunks."""

    def per_day(df: DataFrame) -> DataFrame:
        deleted = F.col("is_deleted") if "is_deleted" in df.columns else F.lit(False)
        return (
            df.filter(F.col("modified_at") > instant_lit(EPOCH))
            .groupBy(utc_date("modified_at").alias("change_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(deleted, 1)).alias("deletes"))
        )

    return per_feed(spark, root, per_day)
