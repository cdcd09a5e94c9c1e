"""Structured Streaming loads and monitors over raw-zone entity folders."""

from tidemark.streaming.load import (
    checkpoint_dir,
    merge_schemas,
    saved_schema,
    stream_entity,
    stream_load,
    unloaded_columns,
)
from tidemark.streaming.monitor import arrival_counts, monitor_result, run_arrival_monitor
from tidemark.streaming.switch import switch_to_stream

__all__ = [
    "arrival_counts",
    "checkpoint_dir",
    "merge_schemas",
    "monitor_result",
    "run_arrival_monitor",
    "saved_schema",
    "stream_entity",
    "stream_load",
    "switch_to_stream",
    "unloaded_columns",
]
