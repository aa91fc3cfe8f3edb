"""Building small logs for tests: rows in arrival order, written as a data folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from keyflow.sources.schemas import LOG_SCHEMAS

# Minute 0 of the small logs, at a full hour.
ORIGIN = datetime(2024, 5, 14, 8, 0, tzinfo=timezone.utc)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return ORIGIN + timedelta(minutes=minutes, seconds=seconds)


def epoch_ms(t: datetime) -> int:
    return int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(milliseconds=1))


def order(key, price, t, order_id="order-1", user="user-1", time_ms=None):
    """An electronic order value (order_id, electronic_id, user_id, price, time)."""
    return (order_id, key, user, float(price), epoch_ms(t) if time_ms is None else time_ms)


def log_rows(entries, partition: int = 0):
    """(key, value, ts) entries in arrival order -> envelope rows with offsets 0, 1, 2, ..."""
    return [(partition, i, ts, key, value) for i, (key, value, ts) in enumerate(entries)]


def write_logs(spark, **topics) -> str:
    """Write each topic's envelope rows as ``<topic>.parquet`` in a new folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="keyflow-logs-")
    for topic, rows in topics.items():
        spark.createDataFrame(rows, LOG_SCHEMAS[topic]).coalesce(1).write.parquet(
            os.path.join(folder, f"{topic}.parquet"))
    return folder
