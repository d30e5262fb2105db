"""The message frame: magic byte, 4-byte big-endian schema id, Avro body.

All three parts are read with built-in binary functions, so header checks
stay inside generated code and never reach Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def magic_byte(value: Column) -> Column:
    """Byte 0 as an unsigned int (null for an empty or null value)."""
    return F.when(F.length(value) >= 1, F.conv(F.hex(value.substr(1, 1)), 16, 10).cast("int"))


def schema_id(value: Column) -> Column:
    """Bytes 1-4 as a big-endian unsigned int (bigint); null if too short."""
    return F.when(F.length(value) >= 5, F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("bigint"))


def signed_schema_id(value: Column) -> Column:
    """Bytes 1-4 as a big-endian signed 32-bit int, as registries number them."""
    u = schema_id(value)
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")


def body(value: Column) -> Column:
    """Everything after the 5-byte header (empty when nothing follows)."""
    return F.when(F.length(value) >= 5, value.substr(F.lit(6), F.length(value) - F.lit(5)))
