"""Column-level transformations applied to rows on their way to silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import exact_column, instant_lit

# Name of the ingestion-time column that stream loads add to every row.
INGESTION_TIME = "processing_time"


def column(name: str) -> Column:
    """A column by its exact name, even one containing dots, spaces or backticks."""
    return exact_column(name)


def stamp(df: DataFrame, clock=None, name: str = INGESTION_TIME) -> DataFrame:
    """Add the ingestion time to every row, replacing a source column of that name.

    Without ``clock`` the value is ``current_timestamp()``, which Spark fixes
    once per query, so every row of a micro-batch carries the same time. A
    fixed ``clock`` (any instant :func:`to_instant` accepts) makes runs
    reproducible.
    """
    value = F.current_timestamp() if clock is None else instant_lit(clock)
    existing = [c for c in df.columns if c.lower() == name.lower()]
    if existing:
        df = df.drop(*existing)
    return df.withColumn(name, value)


class MappingError(ValueError):
    """A column mapping names a column the data does not have."""


def remap(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns per ``mapping`` (old name to new name); others keep theirs.

    A mapping entry for an absent column is an error rather than a silent no-op,
    because it usually means the source changed.
    """
    lowered = {c.lower(): c for c in df.columns}
    missing = [old for old in mapping if old.lower() not in lowered]
    if missing:
        raise MappingError(f"mapped columns not in the data: {', '.join(sorted(missing))}")
    return df.withColumnsRenamed({lowered[old.lower()]: new for old, new in mapping.items()})


def is_clean_code(col: Column, length: int = 3) -> Column:
    """True when the value is exactly ``length`` ASCII capital letters."""
    return F.coalesce(col.rlike(rf"\A[A-Z]{{{length}}}\z"), F.lit(False))


def normalized_code(col: Column) -> Column:
    """Code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
