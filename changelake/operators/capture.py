"""Producing change events from tables: snapshots, diffs and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..specs import TableSpec


def snapshot_to_changes(table: DataFrame, s: TableSpec, ts_ms: int) -> DataFrame:
    """Each row of a table as a snapshot-read event (op 'r', no before image)."""
    return table.select(
        *[F.lit(None).cast(t).alias(f"before_{n}") for n, t in s.fields],
        *[F.col(n).cast(t).alias(f"after_{n}") for n, t in s.fields],
        F.lit("r").alias("op"),
        F.lit(int(ts_ms)).cast("bigint").alias("event_ts_ms"),
    )


def diff_to_changes(old: DataFrame, new: DataFrame, s: TableSpec) -> DataFrame:
    """Events that turn snapshot ``old`` into ``new``, one per changed key.

    A full outer join on the key: only in new is an insert, only in old a
    delete, in both with any field different (nulls equal) an update.
    Changes between the two snapshots are not visible.
    """
    fields = s.field_names
    o = old.select(*[F.col(f).alias(f"before_{f}") for f in fields])
    n = new.select(*[F.col(f).alias(f"after_{f}") for f in fields])
    j = o.join(n, o[f"before_{s.key}"] == n[f"after_{s.key}"], "full_outer")
    in_old, in_new = F.col(f"before_{s.key}").isNotNull(), F.col(f"after_{s.key}").isNotNull()
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"before_{f}").eqNullSafe(F.col(f"after_{f}"))
    op = F.when(~in_old, "c").when(~in_new, "d").when(~same, "u")
    out = j.select(F.coalesce(f"after_{s.key}", f"before_{s.key}").alias(s.key), op.alias("op"), *[f"before_{f}" for f in fields], *[f"after_{f}" for f in fields])
    return out.filter(F.col("op").isNotNull())


def route_changes(changes: DataFrame, include: set[str], prefix: str) -> DataFrame:
    """Events of allow-listed ``schema.table`` names, each with its topic."""
    qualified = F.concat_ws(".", "source_schema", "source_table")
    return changes.filter(qualified.isin(sorted(include))).withColumn("topic", F.concat_ws(".", F.lit(prefix), "source_schema", "source_table"))
