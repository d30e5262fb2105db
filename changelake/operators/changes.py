"""Operators over flat bronze change rows.

A change row has ``before_<f>`` and ``after_<f>`` columns per row field, the
operation code ``op`` and the envelope columns. The version order of a key's
events is ``event_ts_ms`` (null lowest) then ``source_lsn`` (the log position,
unique per change); exact repeats and redeliveries share both, so they never
compete with each other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.time import epoch_ms_to_timestamp
from ..specs import OP_DELETE, TableSpec
from .joins import HotKeys, hot_keys
from .sequence import neighbour

_RANK = "__changelake_rank"


def event_key(s: TableSpec) -> Column:
    """Key of an event: the after image's key, else the before image's."""
    return F.coalesce(F.col(s.after_key), F.col(s.before_key))


def version_order(ts: str = "event_ts_ms", lsn: str = "source_lsn", delivery: str | None = "kafka_ts") -> list[Column]:
    """Newest first: greatest time (null lowest), then greatest log position.

    Two deliveries of one log position should be copies; when they are not,
    the first delivery wins, so the result never depends on row order.
    """
    order = [F.col(ts).desc_nulls_last(), F.col(lsn).desc_nulls_last()]
    if delivery:
        order.append(F.col(delivery).asc_nulls_last())
    return order


def earliness(delivery: str = "kafka_ts") -> Column:
    """The delivery time turned round: where the greatest of equal versions is taken, the first delivery wins."""
    return -F.unix_micros(delivery)


def with_later_fields(s: TableSpec, changes: DataFrame) -> TableSpec:
    """The table with the row fields that its history has gained, after the known ones."""
    later = [f for f in changes.schema if f.name.startswith("after_") and f.name.removeprefix("after_") not in s.field_names]
    return replace(s, fields=(*s.fields, *((f.name.removeprefix("after_"), f.dataType) for f in later)))


def keep_after_images(changes: DataFrame, s: TableSpec) -> DataFrame:
    """Events that carry an after image; deletes drop out without reading op."""
    return changes.filter(F.col(s.after_key).isNotNull())


def flatten_after(changes: DataFrame, s: TableSpec, keep: tuple[str, ...] = ("event_ts_ms",)) -> DataFrame:
    """The after image as top-level columns under their field names."""
    return changes.select(*[F.col(f"after_{f}").alias(f) for f in s.field_names], *keep)


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Topic records without a value are compaction markers, not events."""
    return records.filter(F.col("value").isNotNull())


def tag_table(df: DataFrame, name: str) -> DataFrame:
    """Add the source table's name as the constant column ``table``."""
    return df.withColumn("table", F.lit(name))


def latest_per_key(
    df: DataFrame,
    key: Column | str | list,
    order: list[Column] | None = None,
) -> DataFrame:
    """One row per key: the first row in ``order`` (newest version by default).

    Written as ``row_number() = 1`` so the planner inserts a partial
    group limit before the shuffle: each map task forwards at most one row per
    key, so a key with a huge history costs no more shuffle than any other.
    """
    keys = key if isinstance(key, list) else [key]
    k = [F.col(c) if isinstance(c, str) else c for c in keys]
    if order is None:
        order = version_order(delivery="kafka_ts" if "kafka_ts" in df.columns else None)
    w = Window.partitionBy(*k).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def current_images(
    changes: DataFrame,
    s: TableSpec,
    deletes: str = "ignore",
    before_ms: int | Column | None = None,
    with_updated_at: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The current row of every key, as silver holds it.

    ``deletes="ignore"`` ranks only after images, so a deleted key keeps its
    last image. ``deletes="apply"`` ranks every event by its key (after, else
    before) and drops keys whose newest event is a delete. ``before_ms``
    limits the history to events strictly before that instant (null times
    excluded), giving the table as it stood then. ``carry`` keeps extra
    change-row columns (for example ``source_lsn`` or ``op``).
    """
    if deletes not in ("ignore", "apply"):
        raise ValueError("deletes must be 'ignore' or 'apply'")
    df = changes
    if before_ms is not None:
        df = df.filter(F.col("event_ts_ms") < before_ms)
    if deletes == "ignore":
        df = keep_after_images(df, s)
        key = F.col(s.after_key)
    else:
        key = event_key(s)
    cols = [F.col(f"after_{f}").alias(f) for f in s.field_names]
    carried = [c for c in carry if c not in ("event_ts_ms",)]
    need = {"op", "event_ts_ms", "source_lsn", *carried}
    if "kafka_ts" in df.columns:
        need.add("kafka_ts")
    df = df.select(key.alias("__key"), *[F.col(f"after_{f}") for f in s.field_names], *sorted(need))
    latest = latest_per_key(df, "__key")
    if deletes == "apply":
        latest = latest.filter((F.col("op") != OP_DELETE) & F.col(s.after_key).isNotNull())
    out = [*cols, F.col("event_ts_ms")]
    if with_updated_at:
        out.append(epoch_ms_to_timestamp("event_ts_ms").alias("updated_at"))
    out += [F.col(c) for c in carried]
    return latest.select(*out)


def latest_events(changes: DataFrame, s: TableSpec, before_ms: int | None = None) -> DataFrame:
    """Newest event of every key (after, else before key), deletes included.

    Returns ``key``, ``op``, ``event_ts_ms``, ``source_lsn`` and the after
    fields under their names.
    """
    df = changes
    if before_ms is not None:
        df = df.filter(F.col("event_ts_ms") < before_ms)
    df = df.select(
        event_key(s).alias("key"),
        "op",
        "event_ts_ms",
        "source_lsn",
        *(["kafka_ts"] if "kafka_ts" in df.columns else []),
        *[F.col(f"after_{f}").alias(f) for f in s.field_names],
    )
    return latest_per_key(df, "key")


def version_intervals(changes: DataFrame, s: TableSpec, hot: HotKeys | None = None) -> DataFrame:
    """Every after image with the time the next version of its key starts.

    ``valid_to_ms`` is null for a key's newest version. The table as of an
    instant ``t`` (deletes ignored) is the rows with ``event_ts_ms < t`` and
    ``valid_to_ms`` null or at least ``t``; events without a time never count.
    Keys with a large share of the history (``hot``, detected when not
    given) are split into time chunks so no task holds a whole hot history.
    """
    df = keep_after_images(changes, s).filter(F.col("event_ts_ms").isNotNull())
    order = ["event_ts_ms", "source_lsn"]
    if "kafka_ts" in df.columns:
        df, order = df.withColumn("__earliness", earliness()), [*order, "__earliness"]
    if hot is None:
        hot = hot_keys(df.select(s.after_key), s.after_key)
    nxt = neighbour(df, s.after_key, order, ["event_ts_ms"], "next", hot, out="__next")
    return nxt.select(
        *[F.col(f"after_{f}").alias(f) for f in s.field_names],
        "event_ts_ms",
        F.col("__next.event_ts_ms").alias("valid_to_ms"),
    )


def current_at(t_ms: int | Column) -> Column:
    """Whether a row of a version-interval table is current just before ``t_ms``."""
    return (F.col("event_ts_ms") < t_ms) & (F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") >= t_ms))


def as_of(intervals: DataFrame, t_ms: int) -> DataFrame:
    """Rows of a version-interval table current just before ``t_ms``."""
    return intervals.filter(current_at(t_ms)).drop("valid_to_ms").withColumn("updated_at", epoch_ms_to_timestamp("event_ts_ms"))


def distinct_events(changes: DataFrame, lsn: str = "source_lsn") -> DataFrame:
    """One row per log position; copies and redeliveries collapse.

    Keeps the earliest delivery, so ``kafka_ts`` is the first publish time.
    """
    return latest_per_key(changes, lsn, [F.col("kafka_ts").asc_nulls_last()])
