"""Stateful streams over change rows: live current state, de-duplication,
event-time change rates and a continuously refreshed wide table.

State lives in Spark's state store (checkpointed with each query). Result
tables written from ``foreachBatch`` are merge-on-read: each micro-batch
appends a delta under a new name per attempt and then moves a small pointer,
so a replayed batch never rewrites a folder that is being read, and the
write cost follows the batch, not the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from .. import session as S
from ..operators.changes import earliness, event_key
from ..operators.joins import NOT_HOT, HotKeys, salted_join
from ..session import ship_package
from ..specs import ALL_TABLES, TableSpec

HEARTBEAT_TABLE = "__heartbeat__"


def newest_event_struct(s: TableSpec) -> F.Column:
    """Event as a struct that orders like the version order: time (null
    lowest), log position, first delivery; then the operation and image."""
    return F.struct(
        F.col("event_ts_ms"),
        F.col("source_lsn"),
        earliness().alias("earliness"),
        F.col("op"),
        *[F.col(f"after_{f}").alias(f) for f in s.field_names],
    )


@dataclass
class MergeOnReadTable:
    """A keyed table kept as a base plus per-batch deltas.

    A micro-batch appends only its changed keys (deletes as markers), so its
    cost follows the batch, not the table. Readers take the newest version
    per key over base and deltas; every ``compact_every`` deltas a new base
    is written and the pointer moves to it. Names are unique per attempt and
    the pointer is written last, so a replayed batch only adds a newer copy.
    """

    spark: SparkSession
    folder: str
    s: TableSpec
    compact_every: int = 8

    @property
    def pointer(self) -> str:
        return f"{self.folder}/_current"

    def _state(self) -> dict:
        import json

        text = S.read_text(self.spark, self.pointer)
        return {"base": None, "deltas": []} if text is None else json.loads(text)

    def _save(self, state: dict) -> None:
        import json

        S.write_text(self.spark, self.pointer, json.dumps(state))

    def versions(self) -> DataFrame | None:
        """Every stored version: the newest of each key and older ones not yet compacted away."""
        st = self._state()
        paths = ([st["base"]] if st["base"] else []) + st["deltas"]
        if not paths:
            return None
        return self.spark.read.parquet(*[f"{self.folder}/{p}" for p in paths])

    def _newest(self, versions: DataFrame | None = None) -> DataFrame | None:
        from ..operators.changes import latest_per_key

        v = self.versions() if versions is None else versions
        if v is None:
            return None
        # The order of the struct; numbers come first on their own because they sort much faster.
        return latest_per_key(v, self.s.key, [F.col(c).desc() for c in ("v.event_ts_ms", "v.source_lsn", "v.earliness", "v")])

    def append(self, changed: DataFrame, batch_id: int, compact: bool = True) -> None:
        """``changed``: the key column and ``v``, the newest event struct.

        With ``compact=False`` the caller runs :meth:`maybe_compact` later,
        once nothing it still reads depends on the current files.
        """
        st = self._state()
        name = f"delta-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        changed.write.mode("errorifexists").parquet(S.mark_created(f"{self.folder}/{name}"))
        st["deltas"] = [d for d in st["deltas"] if not d.startswith(f"delta-{batch_id:08d}-")] + [name]
        self._save(st)
        if compact:
            self.maybe_compact(batch_id)

    def maybe_compact(self, batch_id: int) -> None:
        if len(self._state()["deltas"]) >= self.compact_every:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        newest = self._newest()
        if newest is None:
            return
        name = f"base-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        newest.write.mode("errorifexists").parquet(S.mark_created(f"{self.folder}/{name}"))
        old = self._state()
        self._save({"base": name, "deltas": []})
        for p in ([old["base"]] if old["base"] else []) + old["deltas"]:
            S.delete_own_path(self.spark, f"{self.folder}/{p}")

    def read(self, versions: DataFrame | None = None) -> DataFrame:
        """Current rows: keys whose newest event is not a delete.

        ``versions`` limits them to some keys; it must hold all versions of each.
        """
        schema = T.StructType([T.StructField(n, t, True) for n, t in self.s.fields] + [T.StructField("event_ts_ms", T.LongType(), True)])
        newest = self._newest(versions)
        if newest is None:
            return self.spark.createDataFrame([], schema)
        live = newest.filter((F.col("v.op") != "d") & F.col(f"v.{self.s.key}").isNotNull())
        return live.select(*[F.col(f"v.{f}").alias(f) for f in self.s.field_names], F.col("v.event_ts_ms").alias("event_ts_ms"))


def latest_state(
    changes: DataFrame,
    s: TableSpec,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 8,
) -> tuple[StreamingQuery, MergeOnReadTable]:
    """Keep the current rows of a table from its change stream.

    The newest event per key is a streaming ``max`` over an ordered struct
    held in the state store: a late event older than the kept version loses,
    a newer delete wins and keeps its marker, and redeliveries change
    nothing. Each micro-batch upserts its changed keys into a merge-on-read
    result table.
    """
    keyed = changes.filter(event_key(s).isNotNull())
    agg = keyed.groupBy(event_key(s).alias(s.key)).agg(F.max(newest_event_struct(s)).alias("v"))
    table = MergeOnReadTable(changes.sparkSession, folder, s, compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(), table


def first_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows with the same log position, the one delivered first."""
    held = [b for b in batches if b.num_rows]
    if held:
        rows = pa.Table.from_batches(held).sort_by([("source_lsn", "ascending"), ("kafka_ts", "ascending")])
        same = rows["source_lsn"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        yield from rows.filter(pa.array(np.diff(same, prepend=-1) != 0)).to_batches()


def dedup_events(changes: DataFrame, horizon: str = "7 days") -> DataFrame:
    """Each event (log position) once, from its first delivery.

    Deliveries that share a micro-batch meet in one task, which keeps the
    earliest. Between micro-batches, which come in delivery order, state bounded
    by a watermark on delivery time drops redeliveries within ``horizon``.
    """
    ship_package(changes.sparkSession)
    first = changes.repartition("source_lsn").mapInArrow(first_deliveries, changes.schema)
    return first.withWatermark("kafka_ts", horizon).dropDuplicatesWithinWatermark(["source_lsn"])


def change_rate_windows(changes: DataFrame, lateness: str = "4 days", size: str = "1 hour") -> DataFrame:
    """Rows and distinct events per table in tumbling event-time windows.

    Two chained streaming aggregations: per (table, window, event) copies,
    then per (table, window) events and rows. Windows are emitted in append
    mode once the watermark passes them. Rows of the heartbeat table carry
    no data; they only move event time forward so idle streams close windows.
    """
    e = changes.filter(F.col("event_ts_ms").isNotNull()).withColumn("__et", F.timestamp_millis("event_ts_ms")).withWatermark("__et", lateness)
    beat = (F.col("table") == F.lit(HEARTBEAT_TABLE)).cast("int")
    per_event = e.groupBy("table", F.window("__et", size).alias("w"), "source_lsn").agg(
        F.count(F.lit(1)).alias("copies"), F.max(beat).alias("beat")
    )
    per_window = per_event.groupBy("table", "w").agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").alias("rows"), F.max("beat").alias("beat")
    )
    # Heartbeats are dropped by an aggregated flag: a filter on the table
    # column would be pushed below the watermark and stop them moving it.
    out = per_window.filter(F.col("beat") == 0)
    return out.select("table", F.col("w.start").alias("window_start"), "events", "rows")


def generic_schema(tables: tuple[TableSpec, ...] = ALL_TABLES) -> T.StructType:
    """The layout of :func:`generic_changes`; its ``image`` has the row fields of all tables, each name once."""
    fields = {name: kind for s in tables for name, kind in s.fields}
    image = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    return T.StructType.fromDDL("table string, key bigint, op string, event_ts_ms bigint, source_lsn bigint, kafka_ts timestamp").add("image", image)


def generic_changes(changes: DataFrame, s: TableSpec, tables: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """A table's change rows in a layout shared by all tables, so five streams
    can be unioned into one. Fields of other tables are null in its after image."""
    fields = [(F.col(f"after_{f.name}") if f.name in s.field_names else F.lit(None)).cast(f.dataType).alias(f.name) for f in generic_schema(tables)["image"].dataType]
    image = F.when(F.col(s.after_key).isNotNull(), F.struct(*fields))
    return changes.select(
        F.lit(s.name).alias("table"), event_key(s).alias("key"), "op", "event_ts_ms", "source_lsn", "kafka_ts", image.alias("image")
    )


@dataclass
class OrderVersionedGold:
    """The wide order table as per-order versions, merge-on-read.

    A micro-batch appends the rebuilt rows of the orders it touched plus one
    marker row per touched order, all tagged with the batch number. Readers
    keep each order's rows of its newest version and drop the markers, so an
    order whose lines are gone disappears. Every ``compact_every`` deltas the
    visible rows are written as a new base.
    """

    spark: SparkSession
    folder: str
    compact_every: int = 8
    hot: HotKeys = NOT_HOT

    @property
    def pointer(self) -> str:
        return f"{self.folder}/_current"

    def _state(self) -> dict:
        import json

        text = S.read_text(self.spark, self.pointer)
        return {"base": None, "deltas": []} if text is None else json.loads(text)

    def _save(self, state: dict) -> None:
        import json

        S.write_text(self.spark, self.pointer, json.dumps(state))

    def _visible(self) -> DataFrame | None:
        from ..operators.gold import keep_newest_per_key

        st = self._state()
        paths = ([st["base"]] if st["base"] else []) + st["deltas"]
        if not paths:
            return None
        rows = self.spark.read.parquet(*[f"{self.folder}/{p}" for p in paths])
        return keep_newest_per_key(rows, "order_id", "__version", self.hot).filter(~F.col("__marker"))

    def append(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        from ..specs import GOLD_NAMES, GOLD_SCHEMA

        markers = touched.select(
            *[F.col("order_id") if n == "order_id" else F.lit(None).cast(GOLD_SCHEMA[n].dataType).alias(n) for n in GOLD_NAMES]
        ).withColumn("__marker", F.lit(True))
        delta = rows.select(*GOLD_NAMES).withColumn("__marker", F.lit(False)).unionByName(markers)
        name = f"delta-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        delta.withColumn("__version", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
            S.mark_created(f"{self.folder}/{name}")
        )
        st = self._state()
        st["deltas"] = [d for d in st["deltas"] if not d.startswith(f"delta-{batch_id:08d}-")] + [name]
        self._save(st)
        if len(st["deltas"]) >= self.compact_every:
            visible = self._visible()
            base = f"base-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
            visible.withColumn("__version", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
                S.mark_created(f"{self.folder}/{base}")
            )
            self._save({"base": base, "deltas": []})
            for p in ([st["base"]] if st["base"] else []) + st["deltas"]:
                S.delete_own_path(self.spark, f"{self.folder}/{p}")

    def read(self) -> DataFrame:
        from ..specs import GOLD_NAMES, GOLD_SCHEMA

        visible = self._visible()
        if visible is None:
            return self.spark.createDataFrame([], GOLD_SCHEMA)
        return visible.select(*GOLD_NAMES)


def touched_orders(changed: DataFrame, by_name: dict[str, TableSpec], versions: dict[str, DataFrame], hot_customers: HotKeys = NOT_HOT) -> DataFrame:
    """Ids of the orders whose wide rows may differ after ``changed`` rows (``table``, ``key``).

    ``versions`` are the stored versions of each table, the changed rows included.
    A changed line, payment or shipment may have belonged to another order before,
    which loses it; so every order that a version of it names is touched. Older
    versions can only add orders that are rebuilt as they were, so no version has
    to be ranked here.
    """
    touched = changed.filter(F.col("table") == "orders").select(F.col("key").alias("order_id"))
    for name, s in by_name.items():
        keys = changed.filter(F.col("table") == name).select(F.col("key").alias(s.key))
        if name == "customers":
            owned = versions["orders"].select("order_id", F.col("v.customer_id").alias("customer_id"))
            touched = touched.unionByName(salted_join(owned, keys.distinct(), s.key, "left_semi", hot_customers).select("order_id"))
        elif name != "orders":
            held = versions[name].select(s.key, F.col("v.order_id").alias("order_id"))
            touched = touched.unionByName(held.join(keys, s.key, "left_semi").select("order_id"))
    return touched.filter(F.col("order_id").isNotNull()).distinct()


def gold_refresh(
    changes: DataFrame,
    tables: tuple[TableSpec, ...],
    folder: str,
    checkpoint: str,
    hot: tuple[HotKeys, HotKeys] = (NOT_HOT, NOT_HOT),
    available_now: bool = True,
    compact_every: int = 8,
) -> tuple[StreamingQuery, OrderVersionedGold]:
    """Keep the wide order table current from the unioned change streams.

    Per micro-batch: append each table's new after images to its
    merge-on-read snapshot (newest version per key on read, deletes
    ignored), find the orders the batch touches (the orders themselves, the
    orders that changed lines, payments and shipments belong or belonged to,
    and the orders of changed customers), rebuild their fan-out rows from the
    snapshots and append them as the orders' newest version. Writes follow the
    batch size; each snapshot is put in order once to rebuild the touched orders.
    """
    from ..operators.gold import gold_project, wide_rows

    spark = changes.sparkSession
    by_name = {s.name: s for s in tables}
    snaps = {s.name: MergeOnReadTable(spark, f"{folder}/{s.snapshot_name}", s, compact_every) for s in tables}
    gold = OrderVersionedGold(spark, f"{folder}/wide_orders", compact_every, hot[0])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        from ..functions.time import epoch_ms_to_timestamp

        batch = batch.persist()
        affected = None
        try:
            versions = {}
            for name, s in by_name.items():
                ev = batch.filter((F.col("table") == name) & F.col("image").isNotNull())
                changed = ev.select(
                    F.col("key").alias(s.key),
                    F.struct(
                        "event_ts_ms", "source_lsn", earliness().alias("earliness"), F.lit("r").alias("op"), *[F.col(f"image.{f}").alias(f) for f in s.field_names]
                    ).alias("v"),
                )
                snaps[name].append(changed, batch_id, compact=False)
                versions[name] = snaps[name].versions()
            affected = touched_orders(batch.filter(F.col("image").isNotNull()), by_name, versions, hot[1]).persist()
            versions["orders"] = versions["orders"].join(affected, "order_id", "left_semi")
            current = {name: snaps[name].read(v).withColumn("updated_at", epoch_ms_to_timestamp("event_ts_ms")) for name, v in versions.items()}
            rows = gold_project(
                wide_rows(
                    current["orders"], current["items"], current["customers"], current["payments"], current["shippings"], hot_orders=hot[0], hot_customers=hot[1]
                )
            )
            gold.append(rows, affected, batch_id)
            for snap in snaps.values():
                snap.maybe_compact(batch_id)
        finally:
            batch.unpersist()
            if affected is not None:
                affected.unpersist()

    w = changes.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(), gold
