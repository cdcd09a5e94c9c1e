"""Operators: silver tables, the control table, the run lock and reports over change histories."""

from tidemark.operators.control import (
    BATCH_MODE,
    CONTROL_SCHEMA,
    STREAM_MODE,
    MarkState,
    compact_control,
    control_table,
    current_state,
    init_control,
    lookup,
    record,
    seed,
    upsert_marks,
)
from tidemark.operators.guard import ConcurrentRunError, run_lock
from tidemark.operators.tables import (
    BATCH_COLUMN,
    SchemaConflict,
    append_batch,
    check_compatible,
    read_table,
    replace_table,
    schema_problems,
    table_schema,
    write_batch,
)

__all__ = [
    "BATCH_COLUMN",
    "BATCH_MODE",
    "CONTROL_SCHEMA",
    "STREAM_MODE",
    "ConcurrentRunError",
    "MarkState",
    "SchemaConflict",
    "append_batch",
    "check_compatible",
    "compact_control",
    "control_table",
    "current_state",
    "init_control",
    "lookup",
    "read_table",
    "record",
    "replace_table",
    "run_lock",
    "schema_problems",
    "seed",
    "table_schema",
    "upsert_marks",
    "write_batch",
]
