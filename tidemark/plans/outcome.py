"""Per-entity outcomes of a load and the run report table they form."""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.instants import instant_to_micros

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"
REFUSED = "refused"
MISSING = "missing"

REPORT_FOLDER = "_load_reports"


@dataclass
class Outcome:
    entity: str
    status: str
    rows_loaded: int = 0
    old_watermark: datetime | None = None
    new_watermark: datetime | None = None
    error: str | None = None
    mode: str = "batch"
    target: str | None = None
    load_seq: int | None = None
    audited_rows: int | None = None
    added_columns: list[str] = field(default_factory=list)
    seconds: float | None = None


_ROW_SCHEMA = (
    "entity string, status string, rows_loaded long, old_micros long, new_micros long, error string, "
    "mode string, target string, load_seq long, audited_rows long, added_columns array<string>, "
    "seconds double"
)


def observation_name(*parts) -> str:
    """A unique name for an ``Observation``: entities load concurrently, and
    two observations with one name would be mixed up."""
    text = "_".join(str(p) for p in parts)
    return re.sub(r"\W", "_", text) + "_" + uuid.uuid4().hex[:12]


def short_error(exc: Exception) -> str:
    """An error's type and whole message with its causes, without stack frames, for the report."""
    lines = [line for line in str(exc).strip().splitlines() if not line.lstrip().startswith(("at ", "... "))]
    return f"{type(exc).__name__}: " + "\n".join(lines)


def report_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """The outcomes as a DataFrame; marks become ``timestamp`` from epoch microseconds."""
    rows = [
        (
            o.entity,
            o.status,
            int(o.rows_loaded),
            instant_to_micros(o.old_watermark),
            instant_to_micros(o.new_watermark),
            o.error,
            o.mode,
            o.target,
            o.load_seq,
            o.audited_rows,
            list(o.added_columns),
            None if o.seconds is None else float(o.seconds),
        )
        for o in outcomes
    ]
    return spark.createDataFrame(rows, _ROW_SCHEMA).select(
        "entity",
        "status",
        "rows_loaded",
        F.timestamp_micros("old_micros").alias("old_watermark"),
        F.timestamp_micros("new_micros").alias("new_watermark"),
        "error",
        "mode",
        "target",
        "load_seq",
        "audited_rows",
        "added_columns",
        "seconds",
    )


def run_each(names: list[str], work, max_parallel: int = 1) -> list:
    """``work(name)`` for every name, in order of ``names``; with ``max_parallel`` > 1
    the calls run on a thread pool so their Spark jobs share the cluster. An
    :class:`Outcome` result gets the wall-clock seconds its work took."""

    def timed(name):
        start = time.perf_counter()
        result = work(name)
        if isinstance(result, Outcome):
            result.seconds = time.perf_counter() - start
        return result

    if max_parallel <= 1 or len(names) <= 1:
        return [timed(n) for n in names]
    with ThreadPoolExecutor(max_workers=max_parallel, thread_name_prefix="tidemark-entity") as pool:
        return list(pool.map(timed, names))


def write_report(spark: SparkSession, silver: str, report: DataFrame) -> str:
    """Append a run's report to ``<silver>/_load_reports`` and return the run id."""
    run_id = uuid.uuid4().hex
    (
        report.withColumn("run_id", F.lit(run_id))
        .withColumn("reported_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{silver.rstrip('/')}/{REPORT_FOLDER}")
    )
    return run_id


def read_reports(spark: SparkSession, silver: str) -> DataFrame:
    """Every run report appended under ``silver`` (with ``run_id`` and ``reported_at``)."""
    return spark.read.option("mergeSchema", "true").parquet(f"{silver.rstrip('/')}/{REPORT_FOLDER}")


def report_history(spark: SparkSession, silver: str) -> DataFrame:
    """One row per entity and run, numbered per entity in order of reporting:
    ``entity, run, mode, status, rows_loaded, new_watermark, seconds``."""
    w = Window.partitionBy("entity").orderBy("reported_at", "run_id")
    return read_reports(spark, silver).select(
        "entity",
        F.row_number().over(w).alias("run"),
        "mode",
        "status",
        "rows_loaded",
        "new_watermark",
        "seconds",
    )
