"""Neighbours in each key's ordered history, balanced for hot keys.

``Window.partitionBy(key)`` puts a key's whole history in one task, so a key
holding a third of the rows makes one task do a third of the work. Here each
hot key is cut into about as many consecutive time ranges as it holds tasks'
shares, at approximate quantiles of its order time; the window runs per
(key, chunk), and the rows at chunk edges take their neighbour from a
boundary table with a row for each chunk of a hot key. All hot keys together have
fewer than four chunks for each task, so that table is broadcast. Other keys are computed exactly as a plain window would.

Callers order by columns that make each row's position unique (for
example, time then log position); rows equal in the order are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .joins import SHARES, HotKeys, hot_keys

CHUNK = "__changelake_chunk"
_LEVEL, _BOUNDS, _OWNER = "__changelake_level", "__changelake_bounds", "__changelake_owner"
_OTHER = -1  # chunk of keys that are not hot


def chunked(df: DataFrame, key: str, time_col: str, hot: HotKeys | None) -> DataFrame:
    """Add the chunk column: the time range of a hot key's history from 0, or -1 for other keys."""
    if hot is None or hot.table is None:
        return df.withColumn(CHUNK, F.lit(_OTHER))
    # Quantiles need constant fractions, so keys go by the power of two that covers their shares.
    level = F.ceil(F.log2(SHARES)).cast("int")
    marked = hot.mark(df, key).withColumn(_LEVEL, level).drop(SHARES)
    levels = range(1, (hot.most - 1).bit_length() + 1)
    bounds = [
        F.percentile_approx(F.when(F.col(_LEVEL) == n, F.col(time_col)), [i / 2**n for i in range(1, 2**n)], max(1000, 4 * 2**n))
        for n in levels
    ]
    q = marked.where(F.col(_LEVEL).isNotNull()).groupBy(F.col(key).alias(_OWNER)).agg(F.coalesce(*bounds).alias(_BOUNDS))
    t = F.col(time_col)
    idx = F.when(F.col(_LEVEL).isNull(), _OTHER).when(t.isNull() | F.col(_BOUNDS).isNull(), 0)
    idx = idx.otherwise(F.size(F.filter(F.array_distinct(_BOUNDS), lambda b: b <= t)))
    with_bounds = marked.join(F.broadcast(q), F.col(key) == F.col(_OWNER), "left")
    return with_bounds.withColumn(CHUNK, idx.cast("int")).drop(_BOUNDS, _LEVEL, _OWNER)


def _payload(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def neighbour(
    df: DataFrame,
    key: str,
    order: list[str],
    cols: list[str],
    direction: str = "next",
    hot: HotKeys | None = None,
    out: str = "__neighbour",
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the next (or previous) row of
    the same key in ``order``; null at the end (or start) of the history."""
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    d = chunked(df, key, order[0], hot)
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    step = F.lead if direction == "next" else F.lag
    d = d.withColumn(out, step(_payload(cols)).over(w))
    if hot is None or hot.table is None:
        return d.drop(CHUNK)
    edge_row = F.struct(*[F.col(c) for c in order], _payload(cols).alias("p"))
    pick = F.min if direction == "next" else F.max
    edges = d.filter(F.col(CHUNK) != _OTHER).groupBy(key, CHUNK).agg(pick(edge_row).alias("__edge"))
    over_chunks = Window.partitionBy(key).orderBy(CHUNK)
    across = edges.select(key, CHUNK, step("__edge").over(over_chunks)["p"].alias("__across"))
    d = d.join(F.broadcast(across), [key, CHUNK], "left")
    return d.withColumn(out, F.coalesce(F.col(out), F.col("__across"))).drop("__across", CHUNK)


def carry_last(
    df: DataFrame,
    key: str,
    order: list[str],
    col: str,
    hot: HotKeys | None = None,
    out: str = "__carried",
) -> DataFrame:
    """Add ``out``: the last non-null ``col`` of the key at or before each row."""
    d = chunked(df, key, order[0], hot)
    w = Window.partitionBy(key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn(out, F.last(col, ignorenulls=True).over(w))
    if hot is None or hot.table is None:
        return d.drop(CHUNK)
    last_row = F.struct(*[F.col(c) for c in order], F.col(col).alias("v"))
    tails = d.filter((F.col(CHUNK) != _OTHER) & F.col(col).isNotNull()).groupBy(key, CHUNK).agg(F.max(last_row)["v"].alias("__tail"))
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = tails.select(key, (F.col(CHUNK) + 0).alias(CHUNK), F.col("__tail"))
    chunk_ids = d.filter(F.col(CHUNK) != _OTHER).select(key, CHUNK).distinct()
    seeded = chunk_ids.join(carry_in, [key, CHUNK], "left").select(key, CHUNK, F.last("__tail", ignorenulls=True).over(before).alias("__in"))
    d = d.join(F.broadcast(seeded), [key, CHUNK], "left")
    return d.withColumn(out, F.coalesce(F.col(out), F.col("__in"))).drop("__in", CHUNK)


def version_at(
    points: DataFrame, versions: DataFrame, key: str, order: tuple[str, ...] = ("source_lsn",)
) -> DataFrame:
    """Each point in time with ``version``: that of the last row of its key in ``versions`` not after it.

    Both sides have ``key`` and ``at``; ``versions`` also has ``version``, never null, and
    the columns of ``order``, which decide among equal times. A point without a key, a
    time or an earlier version gets null. Both sides become one sequence per key, so a
    key with many points and many versions costs their sum, not their product.
    """
    payload = [c for c in points.columns if c not in (key, "at")]
    kind, version = versions.schema["version"].dataType, F.col("version")
    nothing = F.lit(None).cast(points.select(F.struct(*payload).alias("p")).schema["p"].dataType)
    placed = F.col(key).isNotNull() & F.col("at").isNotNull()
    asked = points.where(placed).select(
        key, "at", F.lit(1).alias("__kind"), *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in order],
        F.lit(None).cast(kind).alias("version"), F.struct(*payload).alias("__point"),
    )
    known = versions.where(placed).select(key, "at", F.lit(0).alias("__kind"), *order, version, nothing.alias("__point"))
    both = known.unionByName(asked)
    carried = carry_last(both, key, ["at", "__kind", *order], "version", hot_keys(both.select(key), key), out="__version")
    found = carried.where(F.col("__kind") == 1).select(key, "at", "__point.*", F.col("__version").alias("version"))
    return found.unionByName(points.where(~placed).withColumn("version", F.lit(None).cast(kind)))
