"""Places in a total order, without a window that holds the whole table.

Rows are sorted in ranges, numbered within each task and written once, so that
the numbers hold also when executors are lost. The sizes of the ranges then give
each task's numbers their offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .joins import hot_keys, salted_join

_SLOT, _TASK, _BEFORE = "__changelake_slot", "__changelake_task", "__changelake_before"


def positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 and without gaps.

    Rows equal in ``order`` get neighbouring places in any order. The sort reads
    ``df`` twice, once to find its ranges, so pass narrow rows or stored ones.
    """
    slots = df.sort(*order).withColumn(_SLOT, F.monotonically_increasing_id()).checkpoint()
    # The upper bits number the task, the lower ones its rows from 0.
    slots = slots.withColumn(_TASK, F.shiftright(_SLOT, 33))
    before = F.sum("n").over(Window.orderBy(_TASK).rowsBetween(Window.unboundedPreceding, -1))
    offsets = slots.groupBy(_TASK).agg(F.count(F.lit(1)).alias("n")).select(_TASK, F.coalesce(before, F.lit(0)).alias(_BEFORE))
    place = F.col(_BEFORE) + F.col(_SLOT).bitwiseAND((1 << 33) - 1) + 1
    # One row for each task of the sort.
    return slots.join(F.broadcast(offsets), _TASK).withColumn(out, place).drop(_TASK, _SLOT, _BEFORE)


def dense_ranks(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """``df`` with the dense rank of ``value`` within ``group``, the greatest first and nulls last.

    Each distinct value of a group gets its place in one order of all groups, from
    which the group's first place is taken off. A null group is one of its own.
    """
    pair, owner = "__changelake_pair", "__changelake_group"
    keyed = df.withColumn(pair, F.to_json(F.struct(group, value)))  # nulls are left out of the text
    values = keyed.select(pair, group, value).distinct()
    places = positions(values, [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last()], out).withColumn(owner, F.to_json(F.struct(group)))
    first = places.groupBy(owner).agg(F.min(out).alias("first"))
    ranks = salted_join(places.select(pair, owner, out), first, owner, "inner", hot_keys(places, owner))
    ranks = ranks.select(pair, (F.col(out) - F.col("first") + 1).cast("int").alias(out))
    return salted_join(keyed, ranks, pair, "inner", hot_keys(keyed, pair)).select(*df.columns, out)
