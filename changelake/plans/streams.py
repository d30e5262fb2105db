"""Streaming jobs over the lake's change tables, replayed in arrival order.

Each job lands the tables it reads in a run folder in ``kafka_ts`` order,
reads them back as file streams over several micro-batches, runs the
streaming plan until the input is drained, and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import session as S
from ..sources.lake import read_changes
from ..sources.replay import land_in_order, land_together, landed_stream
from ..specs import ALL_TABLES, ORDERS, PAYMENTS, TableSpec, change_schema
from ..streaming.alerts import unpaid_orders
from ..streaming.bronze import append_stream, await_all
from ..streaming.state import change_rate_windows, dedup_events, latest_state


def replay_changes(spark: SparkSession, root: str, s: TableSpec, folder: str, slices: int = 4) -> DataFrame:
    """Land one change table in arrival order and open it as a file stream."""
    ch = read_changes(spark, root, s)
    land_in_order(ch, folder, "kafka_ts", slices)
    return landed_stream(spark, folder, ch.schema)


def streaming_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders maintained from the change stream, deletes applied."""
    run = S.new_run_dir(spark, "latest-state")
    stream = replay_changes(spark, root, ORDERS, f"{run}/landing")
    q, table = latest_state(stream, ORDERS, f"{run}/orders_current", f"{run}/_checkpoint")
    await_all([q])
    return table.read()


def streaming_dedup_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment events once each, from their first delivery."""
    run = S.new_run_dir(spark, "dedup")
    stream = replay_changes(spark, root, PAYMENTS, f"{run}/landing")
    out = dedup_events(stream).select(
        F.col("source_lsn").alias("lsn"), "op", "event_ts_ms", "kafka_ts", F.coalesce("after_payment_id", "before_payment_id").alias("payment_id")
    )
    await_all([append_stream(out, f"{run}/events", f"{run}/_checkpoint")])
    return spark.read.parquet(f"{run}/events")


def change_streams(spark: SparkSession, landing: str) -> DataFrame:
    """The five landed change tables as one stream of common columns."""
    parts = []
    for s in ALL_TABLES:
        st = landed_stream(spark, f"{landing}/{s.name}", change_schema(s))
        parts.append(st.select("table", "op", "event_ts_ms", "source_lsn", "kafka_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_change_rate_windows(spark: SparkSession, landing: str, run: str) -> DataFrame:
    """Hourly change rates over landed change tables, read back from the sink."""
    out = change_rate_windows(change_streams(spark, landing))
    await_all([append_stream(out, f"{run}/rates", f"{run}/_checkpoint")])
    return spark.read.parquet(f"{run}/rates")


def run_unpaid_orders(spark: SparkSession, landed: dict[str, str], run: str) -> DataFrame:
    """Alerts for unpaid orders over landed order and payment changes; a second run goes on where the first stopped."""
    orders, payments = (landed_stream(spark, landed[s.name], change_schema(s)) for s in (ORDERS, PAYMENTS))
    await_all([append_stream(unpaid_orders(orders, payments), f"{run}/alerts", f"{run}/_checkpoint")])
    return spark.read.parquet(f"{run}/alerts")


def streaming_gold_refresh(spark: SparkSession, root: str, slices: int = 4, compact_every: int = 8) -> DataFrame:
    """The wide order table kept current from the five change streams.

    When the streams have drained, it equals a full rebuild of gold from
    current state (deletes ignored).
    """
    from ..streaming.state import generic_changes, generic_schema, gold_refresh
    from .gold import hot_customer_ids, hot_order_ids

    run = S.new_run_dir(spark, "gold-stream")
    landed = land_together({s.name: generic_changes(read_changes(spark, root, s), s) for s in ALL_TABLES}, f"{run}/landing", "kafka_ts", slices)
    parts = []
    for s in ALL_TABLES:
        parts.append(landed_stream(spark, landed[s.name], generic_schema()))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    hot = (hot_order_ids(spark, root), hot_customer_ids(spark, root))
    q, table = gold_refresh(stream, ALL_TABLES, f"{run}/tables", f"{run}/_checkpoint", hot=hot, compact_every=compact_every)
    await_all([q])
    return table.read()
