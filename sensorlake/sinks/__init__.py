"""Sinks: the stored history, statistics and rejects tables."""

from sensorlake.sinks.tables import (
    HistoryTable,
    StatisticsTable,
    append_rejects,
    ensure_tables,
    table_columns,
)

__all__ = ["HistoryTable", "StatisticsTable", "append_rejects", "ensure_tables", "table_columns"]
