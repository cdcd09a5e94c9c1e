"""Reporting tables for finance: validity periods, trial balance, posted lines and open balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.ordered import ROWS_PER_TASK, join_spread
from tidemark.reports import export_table

MONEY = "decimal(28,2)"

# Day on which receivables_aging judges how old a charge is.
AGING_AS_OF = date(2024, 6, 30)
AGE_LIMITS = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90, "days_over_90": None}


def record_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each version of a ledger record held."""
    periods = history.validity_periods(export_table(spark, root, "ledger_entries"))
    return periods.select(
        "rec_id", "company", "journal_num", "voucher", "main_account", "posting_date", "posting_type", "amount_mst", "amount_cur",
        "currency", "dims", "description", "row_version", "landed_at", "valid_from", "valid_to",
    )


def trial_balance(entries: DataFrame) -> DataFrame:
    """Opening, debits, credits and closing per month, company and account, from the first entry on.

    ``entries`` are current ledger records. Their amounts are summed by month before
    anything else, so what follows has a row per account and month. The months in
    which anything was posted, some hundreds at most, come to the driver.
    """
    amount, account = F.col("amount_mst").cast(MONEY), ["company", "main_account"]
    moved = entries.groupBy(F.trunc("posting_date", "month").alias("month"), *account).agg(
        F.sum(F.when(amount > 0, amount).otherwise(0)).cast(MONEY).alias("debit"),
        F.sum(F.when(amount < 0, -amount).otherwise(0)).cast(MONEY).alias("credit"),
    )
    months = [r.month for r in moved.select("month").distinct().collect() if r.month is not None]
    listed = F.array(*map(F.lit, months)).cast("array<date>")
    later = F.explode(F.filter(listed, lambda m: m >= F.col("first"))).alias("month")
    nothing = [F.lit(0).cast(MONEY).alias(c) for c in ("debit", "credit")]
    grid = moved.groupBy(*account).agg(F.min("month").alias("first")).select(later, *account, *nothing)
    full = moved.where("month is not null").unionByName(grid).groupBy("month", *account).agg(*[F.sum(c).alias(c) for c in ("debit", "credit")])
    upto = Window.partitionBy(*account).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("debit") - F.col("credit")).over(upto)
    return full.withColumn("closing", closing).select(
        "month",
        *account,
        (F.col("closing") - F.col("debit") + F.col("credit")).cast(MONEY).alias("opening"),
        *[F.col(c).cast(MONEY).alias(c) for c in ("debit", "credit", "closing")],
    )


def monthly_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trial balance of the current ledger."""
    return trial_balance(history.current_state(export_table(spark, root, "ledger_entries")))


def posted_lines(lines: DataFrame, headers: DataFrame, accounts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Current lines of journals that are posted by now, with details of journal and customer.

    Takes the change histories of lines and headers and the customers of one export.
    Lines of a journal or customer with more than ``rows_per_task`` of them are
    joined in several tasks.
    """
    posted = (
        headers.groupBy("journal_num")
        .agg(F.max_by(F.struct("posted", "journal_type", "posted_at"), F.struct("row_version", "rec_id")).alias("h"))
        .where("h.posted")
        .select("journal_num", "h.journal_type", "h.posted_at")
    )
    customers = accounts.dropDuplicates(["account_num"]).select(F.col("account_num").alias("_customer"), F.col("name").alias("customer_name"), "cust_group")
    customer = F.when(F.col("account_type") == "Cust", F.col("account")).alias("_customer")
    current = history.current_state(lines)
    found = join_spread(current, posted, "journal_num", "rec_id", lines.select("journal_num"), rows_per_task=rows_per_task)
    named = join_spread(found.select("*", customer), customers, "_customer", "rec_id", lines.select(customer), "left", rows_per_task)
    amount = (F.col("debit") - F.col("credit")).cast("decimal(19,2)").alias("amount")
    return named.select(
        "rec_id", "journal_num", "line_num", "company", "journal_type", "posted_at", "account_type", "account", "customer_name",
        "cust_group", amount, "currency", "txn_date", "txt",
    )


def posted_journal_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flat reporting table of the current lines of all posted journals."""
    accounts = export_table(spark, root, "customer_accounts").where("snapshot = 2")
    return posted_lines(export_table(spark, root, "journal_lines"), export_table(spark, root, "journal_headers"), accounts)


def open_balances(lines: DataFrame, as_of: date) -> DataFrame:
    """What each account owes per currency by the age of the charge, payments settling the oldest charges first.

    Lines are summed by day first, so an account with very many of them is a row
    per day in what follows.
    """
    account, zero = ["account", "currency"], F.lit(0).cast(MONEY)
    amount = F.col("amount").cast(MONEY)
    days = lines.where(F.col("txn_date") <= F.lit(as_of)).groupBy(*account, "txn_date").agg(
        F.sum(F.greatest(amount, zero)).cast(MONEY).alias("charged"),
        F.sum(F.greatest(-amount, zero)).cast(MONEY).alias("paid"),
        F.max("customer_name").alias("customer_name"),
    )
    own = Window.partitionBy(*account)
    upto = own.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    unsettled = F.least(F.col("charged"), F.greatest(F.sum("charged").over(upto) - F.sum("paid").over(own), zero))
    aged = days.withColumn("unsettled", unsettled).withColumn("age", F.datediff(F.lit(as_of), "txn_date"))
    sums, over = [], -1
    for name, limit in AGE_LIMITS.items():
        inside = (F.col("age") > over) & (F.lit(True) if limit is None else F.col("age") <= limit)
        sums.append(F.sum(F.when(inside, F.col("unsettled")).otherwise(zero)).cast(MONEY).alias(name))
        over = limit
    unapplied = F.greatest(F.sum("paid") - F.sum("charged"), zero).cast(MONEY).alias("unapplied")
    out = aged.groupBy(*account).agg(F.max("customer_name").alias("customer_name"), *sums, unapplied)
    return out.where(" + ".join([*AGE_LIMITS, "unapplied"]) + " > 0")


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open customer balances on the last day of June 2024, by age."""
    return open_balances(posted_journal_lines(spark, root).where("account_type = 'Cust'"), AGING_AS_OF)
