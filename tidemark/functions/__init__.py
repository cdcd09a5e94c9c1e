"""Scalar and column helpers: instants and marks, ingestion stamps, renames."""

from tidemark.functions.columns import (
    INGESTION_TIME,
    MappingError,
    column,
    is_clean_code,
    normalized_code,
    remap,
    stamp,
)
from tidemark.functions.instants import (
    EPOCH,
    UTC,
    earlier_than,
    instant_lit,
    instant_to_micros,
    is_time_type,
    later_than,
    micros_of,
    micros_to_instant,
    seconds_between,
    to_instant,
    utc_date,
    utc_hour,
    utc_slot_time,
)

__all__ = [
    "EPOCH",
    "INGESTION_TIME",
    "UTC",
    "MappingError",
    "column",
    "earlier_than",
    "instant_lit",
    "instant_to_micros",
    "is_clean_code",
    "is_time_type",
    "later_than",
    "micros_of",
    "micros_to_instant",
    "normalized_code",
    "remap",
    "seconds_between",
    "stamp",
    "to_instant",
    "utc_date",
    "utc_hour",
    "utc_slot_time",
]
