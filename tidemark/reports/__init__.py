"""Reporting jobs over a folder of exported tables.

Every job takes ``(spark, root)``: ``root`` is a folder holding one Parquet
dataset per table, named ``<table>.parquet`` (a file or a folder of parts),
as an export of the raw zone's change feeds, listing and configuration
tables. Jobs return DataFrames; nothing is collected except small
configuration rows.

Where a job's result can be stated in SQL, the statement sits beside it as
``<job>.sql`` (DuckDB dialect, tables as views under their names) and the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ERP change-feed entities: every row is a version of a source record.
CHANGE_FEEDS = ("ledger_entries", "journal_lines", "journal_headers")


def export_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def per_feed(spark: SparkSession, root: str, build, entities=CHANGE_FEEDS) -> DataFrame:
    """``build`` applied to each entity's table, tagged with an ``entity`` column and unioned."""
    parts = [build(export_table(spark, root, e)).select(F.lit(e).alias("entity"), "*") for e in entities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
