"""Starting streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer``, by default to work off what has arrived and stop."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()
