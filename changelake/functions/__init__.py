"""Column functions: exact time conversion, text normalisation, wire framing."""

from .time import epoch_ms_to_timestamp, utc_day, timestamp_to_epoch_ms
from .text import normalized

__all__ = ["epoch_ms_to_timestamp", "utc_day", "timestamp_to_epoch_ms", "normalized"]
