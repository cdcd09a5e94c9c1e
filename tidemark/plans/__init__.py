"""Plans: whole loads and replays built from sources and operators."""

from tidemark.plans.batch import (
    DEFAULT_FIELD,
    EntitySpec,
    full_load_entity,
    increment,
    load_entity,
    load_incremental,
    read_source,
)
from tidemark.plans.outcome import EMPTY, FAILED, LOADED, MISSING, REFUSED, Outcome, read_reports, report_frame
from tidemark.plans.quarantine import quarantine_change_times, read_quarantine

__all__ = [
    "DEFAULT_FIELD",
    "EMPTY",
    "FAILED",
    "LOADED",
    "MISSING",
    "REFUSED",
    "EntitySpec",
    "Outcome",
    "full_load_entity",
    "increment",
    "load_entity",
    "load_incremental",
    "quarantine_change_times",
    "read_quarantine",
    "read_reports",
    "read_source",
    "report_frame",
]
