"""Exact conversions between epoch milliseconds and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, exact to the microsecond.

    ``timestamp_millis`` multiplies in integer arithmetic; dividing by 1000 and
    casting a double would round some instants by a microsecond.
    """
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Timestamp as whole epoch milliseconds, truncating microseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c.cast("timestamp"))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def ms_literal(ts: str) -> int:
    """Epoch milliseconds of an ISO instant given in UTC ('2025-03-15 12:00')."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(ts)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)
