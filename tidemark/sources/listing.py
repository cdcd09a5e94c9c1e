"""Raw-zone discovery: which entity folders exist and what they hold.

Two inputs describe a raw zone. :func:`list_entities` asks the file system for
the direct subfolders of the root, which is one listing call and what a load
needs. :func:`file_listing` and any exported listing table share the shape
``(path, length, modification_time)`` with paths relative to the raw root; the
inventory reports over it are distributed aggregations, so they work for a zone
of any size.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_date, utc_slot_time
from tidemark.sources import fs

# Folder of the raw zone that holds schema files rather than data.
SCHEMA_FOLDER = "schemas"


def is_entity_name(name: str) -> bool:
    return name != SCHEMA_FOLDER and not name.startswith(("_", "."))


def list_entities(spark: SparkSession, raw: str) -> list[str]:
    """Entity folders directly under ``raw``, sorted.

    Plain files, the schema folder and hidden or system folders (``_x``,
    ``.x``) are skipped. A missing or unreadable root raises instead of
    looking like a zone with no entities.
    """
    return [e.name for e in fs.list_dir(spark, raw) if e.is_dir and is_entity_name(e.name)]


def file_listing(spark: SparkSession, raw: str) -> DataFrame:
    """Every visible file below ``raw`` as ``(path, length, modification_time)``.

    Uses the ``binaryFile`` source with recursive lookup but never selects the
    ``content`` column, so no file is opened. Spark's listing skips names that
    start with ``_`` or ``.``, so marker files are not included.
    """
    root = raw.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(_strip_scheme(root)) + "/", "")
    return files.select(rel.alias("path"), F.col("length"), F.col("modificationTime").alias("modification_time"))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if "://" in path or path.startswith("file:") else path


def with_entity(listing: DataFrame) -> DataFrame:
    """Listing rows that lie inside an entity folder, with an ``entity`` column.

    The entity is the first path segment of a path that has at least one more
    segment; the schema folder and names starting with ``_`` or ``.`` are not
    entities. Names compare exactly.
    """
    first = F.regexp_extract(F.col("path"), r"^([^/]+)/.", 1)
    return (
        listing.withColumn("entity", first)
        .filter(F.col("entity") != "")
        .filter(F.col("entity") != F.lit(SCHEMA_FOLDER))
        .filter(~F.col("entity").startswith("_") & ~F.col("entity").startswith("."))
    )


def _volume_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("path").endswith(".parquet"), True)).alias("data_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
    ]


def entity_inventory(listing: DataFrame) -> DataFrame:
    """One row per entity folder: files (markers included), data files, bytes and latest file time."""
    return (
        with_entity(listing)
        .groupBy("entity")
        .agg(*_volume_aggs(), F.max("modification_time").alias("latest_file_time"))
    )


def files_by_day(listing: DataFrame) -> DataFrame:
    """Daily arrival volume per entity folder, by the UTC date of the file time."""
    return (
        with_entity(listing)
        .withColumn("day", utc_date("modification_time"))
        .groupBy("entity", "day")
        .agg(*_volume_aggs())
    )


# Data files exported into dated slot folders: <entity>/YYYY/MM/DD/HHMM/<name>.parquet
SLOT_PATH = r"^([^/]+)/(\d{4})/(\d{2})/(\d{2})/(\d{4})/[^/]+\.parquet$"


def slot_files(listing: DataFrame) -> DataFrame:
    """Data files in dated slot folders, with their entity and UTC slot time."""
    p = F.col("path")
    parts = [F.regexp_extract(p, SLOT_PATH, i) for i in range(1, 6)]
    return (
        listing.filter(p.rlike(SLOT_PATH))
        .withColumn("entity", parts[0])
        .withColumn("slot_time", utc_slot_time(parts[1], parts[2], parts[3], parts[4]))
        .filter(F.col("slot_time").isNotNull())
    )


def stale_files(listing: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """Slot-folder data files whose modification time is more than ``tolerance_hours``
    before the slot their folder names. Such files defeat age-based file
    pickup, so they are worth knowing about before a stream load."""
    return (
        slot_files(listing)
        .filter(F.col("modification_time") < F.col("slot_time") - F.expr(f"INTERVAL {int(tolerance_hours)} HOURS"))
        .select("path", "entity", "slot_time", "modification_time")
    )
