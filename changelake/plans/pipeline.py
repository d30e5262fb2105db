"""Multi-step runs: incremental silver, daily replay, end-to-end refresh.

Incremental silver keeps, per key, the newest event including delete
markers and tie-break columns, so merging a later batch of events gives
exactly the snapshot a full rebuild would: a late event older than the kept
version loses, and a late update cannot revive a key deleted later. Each
run writes a new state folder and never the one it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from .. import session as S
from ..functions.time import epoch_ms_to_timestamp, ms_literal
from ..operators.changes import as_of, current_at, event_key, latest_per_key, version_intervals
from ..operators.joins import HotKeys, salted_join
from ..sources.lake import read_changes
from ..specs import ALL_TABLES, GOLD_SCHEMA, ORDERS, TableSpec
from . import gold as G
from .silver import refresh_tables

STATE_COLUMNS = ("op", "event_ts_ms", "source_lsn", "kafka_ts")


def to_state(changes: DataFrame, s: TableSpec) -> DataFrame:
    """Change rows reduced to state columns: key, after image, version."""
    return changes.select(event_key(s).alias("key"), *[F.col(f"after_{f}") for f in s.field_names], *STATE_COLUMNS)


def merge_state(state: DataFrame | None, events: DataFrame, s: TableSpec) -> DataFrame:
    """Newest event per key over the old state and new change rows."""
    new = to_state(events, s)
    both = new if state is None else state.unionByName(new)
    return latest_per_key(both, "key")


def state_snapshot(state: DataFrame, s: TableSpec) -> DataFrame:
    """Current rows of a state: keys whose newest event is not a delete."""
    live = state.filter((F.col("op") != "d") & F.col(f"after_{s.key}").isNotNull())
    return live.select(*[F.col(f"after_{f}").alias(f) for f in s.field_names], "event_ts_ms", epoch_ms_to_timestamp("event_ts_ms").alias("updated_at"))


def write_state(state: DataFrame, folder: str) -> DataFrame:
    state.write.mode("errorifexists").parquet(folder)
    return state.sparkSession.read.parquet(folder)


def incremental_silver_merge(spark: SparkSession, root: str, split: str = "2025-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Orders snapshot built in two runs split by arrival time; equals a full
    rebuild with deletes applied."""
    out = out or S.new_run_dir(spark, "silver-merge")
    ch = read_changes(spark, root, ORDERS)
    cut = F.lit(split).cast("timestamp")
    run1 = write_state(merge_state(None, ch.filter(F.col("kafka_ts") < cut), ORDERS), f"{out}/state-1")
    later = read_changes(spark, root, ORDERS).filter(F.col("kafka_ts") >= cut)
    run2 = write_state(merge_state(run1, later, ORDERS), f"{out}/state-2")
    return state_snapshot(run2, ORDERS)


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    """All five histories as one frame: table, key, after image as JSON, version."""
    parts = []
    for s in ALL_TABLES:
        ch = read_changes(spark, root, s)
        image = F.when(F.col(s.after_key).isNotNull(), F.to_json(F.struct(*[F.col(f"after_{f}").alias(f) for f in s.field_names])))
        parts.append(ch.select(F.lit(s.name).alias("table"), event_key(s).alias("key"), image.alias("image"), *STATE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class DailyState:
    """Newest event per key, grown by one day's rows at a time.

    A day's rows are written beside the state, and reading takes the newest event
    per key over both. Once they outnumber the state, all of it is written anew
    and the folders it came from are deleted, so a row is rewritten a few times
    in all, however many days there are.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys = spark, folder, keys
        self.parts: list[str] = []
        self.base_rows = self.later_rows = 0

    def _write(self, rows: DataFrame, name: str) -> int:
        seen = Observation(name)
        path = S.mark_created(f"{self.folder}/{name}")
        write_state(rows.observe(seen, F.count(F.lit(1)).alias("rows")), path)
        self.parts.append(path)
        return seen.get["rows"]

    def read(self) -> DataFrame | None:
        return latest_per_key(self.spark.read.parquet(*self.parts), self.keys) if self.parts else None

    def merge(self, events: DataFrame, name: str) -> None:
        self.later_rows += self._write(latest_per_key(events, self.keys), name)
        if self.later_rows > self.base_rows and len(self.parts) > 1:
            old, merged = self.parts, self.read()
            self.parts = []
            self.base_rows, self.later_rows = self._write(merged, f"{name}-merged"), 0
            for path in old:
                S.delete_own_path(self.spark, path)


def incremental_equals_full(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every table's state day by day of arrival and compare it with a
    full rebuild: full rows, incremental rows, keys that differ.

    The five tables share one state keyed by (table, key). Their rows are first
    stored by arrival day, so that a day's merge reads that day alone.
    """
    out = out or S.new_run_dir(spark, "silver-daily")
    events = _tagged(spark, root)
    arrivals = f"{out}/arrivals"
    events.withColumn("day", F.date_format("kafka_ts", "yyyy-MM-dd")).where("day is not null").write.partitionBy("day").parquet(arrivals)
    fs, folder = S.filesystem(spark, arrivals)
    days = sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory())
    keys = ["table", "key"]
    state = DailyState(spark, f"{out}/state", keys)
    for day in days:
        arrived = S.mark_created(f"{arrivals}/{day}")
        state.merge(spark.read.schema(events.schema).parquet(arrived), day.removeprefix("day="))
        S.delete_own_path(spark, arrived)

    def live(newest: DataFrame, side: str) -> DataFrame:
        kept = newest.filter((F.col("op") != "d") & F.col("image").isNotNull())
        return kept.select(*keys, F.struct("image", "event_ts_ms").alias(side))

    full = live(latest_per_key(events, keys), "full")
    inc = live(state.read() if state.parts else events.limit(0), "inc")
    stats = full.join(inc, keys, "full").groupBy("table").agg(
        F.count("full").alias("full_rows"), F.count("inc").alias("incremental_rows"), F.count_if(~F.col("full").eqNullSafe(F.col("inc"))).alias("differing")
    )
    names = spark.createDataFrame([(s.name,) for s in ALL_TABLES], "table string")
    return names.join(stats, "table", "left").select(
        "table",
        F.coalesce("full_rows", F.lit(0)).cast("bigint").alias("full_rows"),
        F.coalesce("incremental_rows", F.lit(0)).cast("bigint").alias("incremental_rows"),
        F.coalesce("differing", F.lit(0)).cast("bigint").alias("differing"),
    )


DAY_MS = 86_400_000


def loading_rounds(orders: DataFrame, items: DataFrame, start_ms: int, hot: HotKeys | None = None) -> DataFrame:
    """``order_id``, ``customer_id`` and the one ``round`` in which each order version can be loaded.

    Rounds are days counted from ``start_ms``; the first also takes what came before.
    A version is loaded in the first round at whose end both it and a line of its order
    are current: the mark has not reached it earlier, and has passed it afterwards.
    """
    lines = items.select("order_id", F.col("event_ts_ms").alias("__from"), F.col("valid_to_ms").alias("__to"))
    both = salted_join(lines, orders.select("order_id", "customer_id", "event_ts_ms", "valid_to_ms"), "order_id", "inner", hot)
    first = F.greatest(F.lit(0), F.floor((F.greatest("event_ts_ms", "__from") - start_ms) / DAY_MS)).cast("int")
    end = round_end("round", start_ms)
    met = both.withColumn("round", first).where(current_at(end) & (F.col("__to").isNull() | (F.col("__to") >= end)))
    return met.groupBy("order_id", "customer_id", "event_ts_ms").agg(F.min("round").alias("round")).drop("event_ts_ms")


def round_end(number: str, start_ms: int) -> Column:
    return start_ms + (F.col(number).cast("long") + 1) * DAY_MS


def daily_incremental_replay(
    spark: SparkSession,
    root: str,
    first: str = "2025-02-03",
    last: str = "2025-04-27",
    out: str | None = None,
) -> DataFrame:
    """Replay the schedule from an empty warehouse: for each day D, silver as
    of the end of D, then the incremental gold load against the mark.

    Each table's version intervals are written once, then the versions that a
    round's load can need are stored by round: those of the orders that may pass
    the mark, with their lines, customers, payments and shipments. Silver for a
    day is a filter on its part, so a round costs what it loads. The
    warehouse carries the state between rounds, and each round's rows are tagged
    with its load day.
    """
    from ..sources.warehouse import ParquetWarehouse

    out = out or S.new_run_dir(spark, "replay")
    wh = ParquetWarehouse(spark, f"{out}/warehouse")
    hot = (G.hot_order_ids(spark, root), G.hot_customer_ids(spark, root))

    def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    intervals = {s.name: stored(version_intervals(read_changes(spark, root, s), s), f"intervals/{s.name}") for s in ALL_TABLES}
    day, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    start_ms, rounds = ms_literal(first), (end - day).days + 1
    due = stored(loading_rounds(intervals["orders"], intervals["items"], start_ms, hot[0]).where(F.col("round") < rounds), "due")
    silver = {}
    for s in ALL_TABLES:
        key, spread = ("customer_id", None) if s.name == "customers" else ("order_id", hot[0])
        needed = salted_join(intervals[s.name], due.select(key, "round").distinct(), key, "inner", spread)
        needed = needed.where(current_at(round_end("round", start_ms))).select(*intervals[s.name].columns, "round")
        silver[s.name] = stored(needed.hint("rebalance", "round"), f"silver/{s.name}", "round")
    mark = wh.mark()
    loads = []
    for number in range(rounds):
        cutoff = ms_literal((day + dt.timedelta(days=1)).isoformat())
        cur = {name: as_of(versions.where(F.col("round") == number).drop("round"), cutoff) for name, versions in silver.items()}
        orders = G.incremental_filter(cur["orders"], mark)
        seen = Observation(f"load-{day.isoformat()}")
        rows = G.gold_rows(spark, root, cur, orders, hot=hot).observe(seen, F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("updated_at")).alias("m"))
        folder = wh.append(rows, load_id=day.isoformat())
        got = seen.get
        if folder is not None and got["n"]:
            loads.append((day, folder))
            mark = got["m"] if mark is None else max(mark, got["m"])
        day += dt.timedelta(days=1)
    schema = "load_day date, order_id bigint, item_name string, item_price decimal(12,2), order_total_amount decimal(12,2), payment_amount decimal(12,2), shipping_method string, updated_at timestamp"
    if not loads:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(GOLD_SCHEMA).parquet(f).withColumn("load_day", F.lit(d)) for d, f in loads]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.select("load_day", "order_id", "item_name", "item_price", "order_total_amount", "payment_amount", "shipping_method", "updated_at")


def end_to_end_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the topic tail, rebuild silver, then load gold, in that order.

    Bronze streams drain every topic and stop; silver is rebuilt from the
    bronze history plus the new bronze rows, written and checked (one row
    per key, no null keys); only then does the gold load read the
    snapshots, compare with the warehouse mark and append.
    """
    from .bronze import ingest_tables
    from ..sources.warehouse import ParquetWarehouse

    out = out or S.new_run_dir(spark, "refresh")
    names = tuple(s.name for s in ALL_TABLES)
    paths = ingest_tables(spark, root, out, names, resolve_by="header", drop_fields={"customers": ("segment",)})

    def history(s: TableSpec) -> DataFrame:
        old = read_changes(spark, root, s)
        new = paths[s.name].rows(spark).select(*old.columns)
        return old.unionByName(new)

    silver_dir = f"{out}/silver"
    status = refresh_tables(spark, root, silver_dir, reader=history, strict=True).collect()
    if any(r["status"] != "written" for r in status):
        raise RuntimeError("silver refresh skipped a table; gold not loaded")
    wh = G.warehouse_of(spark, root, f"{out}/warehouse")
    return G.incremental_load(spark, silver_dir, wh)
