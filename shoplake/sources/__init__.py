"""Readers and writers for the layers."""

from shoplake.sources.files import (
    bind_raw_columns, csv_scan, csv_scan_limited, parquet_scan, read_events, read_table,
)
from shoplake.sources.gold import read_gold, write_gold_days, write_gold_partition
from shoplake.sources.sinks import parquet_sink, snapshot_sink

__all__ = [
    "read_table", "read_events", "csv_scan", "csv_scan_limited", "parquet_scan",
    "bind_raw_columns", "read_gold", "write_gold_days", "write_gold_partition",
    "parquet_sink", "snapshot_sink",
]
