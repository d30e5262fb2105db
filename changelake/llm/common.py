"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table, with this package made importable in Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text itself; a null counts as an empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def held_out(key: str | Column = "doc_id") -> Column:
    """Whether a row is kept for evaluation: crc32 of the key as text, modulo 4, is 2.

    A null key is never held out.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """About ``limit`` rows of ``df``, or all of them if there are fewer.

    Rows are chosen by a hash of ``keys``, so a rerun takes the same ones. Used
    only to fit models; everything that is counted or scored covers all rows.
    """
    share = min(1.0, limit / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) < int(share * 1_000_000))
