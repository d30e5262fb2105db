"""Differences between two sets of rows, group by group, in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_ROW = "__changelake_row"


def fingerprint(columns: list[str]) -> Column:
    """96 bits for the values of a row; nulls count by their place."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns), F.hash(*columns))


def row_counts(left: DataFrame, right: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """How often each distinct row of ``columns`` occurs on either side: ``group``, ``n_left``, ``n_right``.

    Rows are counted by fingerprint before the shuffle, and those of one group are
    dealt over many tasks. A fingerprint only has to tell apart rows of one group.
    """
    side = lambda df, a, b: df.select(group, fingerprint(columns).alias(_ROW), F.lit(a).alias("l"), F.lit(b).alias("r"))
    both = side(left, 1, 0).unionByName(side(right, 0, 1))
    return both.groupBy(group, _ROW).agg(F.sum("l").alias("n_left"), F.sum("r").alias("n_right")).drop(_ROW)
