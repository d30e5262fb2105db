"""Data-quality reports over the change tables: volumes, repeats, lateness,
lag percentiles, distinct keys and hot keys. All are aggregations with
map-side combine, so skewed tables and keys cost no more than others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.time import timestamp_to_epoch_ms, utc_day
from ..operators.capture import route_changes
from ..operators.changes import event_key
from ..sources.lake import read_changes
from ..specs import ALL_TABLES


def all_changes(spark: SparkSession, root: str, cols: tuple[str, ...] = ("table", "op", "event_ts_ms", "source_lsn", "kafka_ts"), with_key: bool = False) -> DataFrame:
    """The five change tables as one frame of common columns."""
    parts = []
    for s in ALL_TABLES:
        ch = read_changes(spark, root, s)
        sel = [F.lit(s.name).alias("table") if c == "table" else F.col(c) for c in cols]
        if with_key:
            sel.append(event_key(s).alias("key"))
        parts.append(ch.select(*sel))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct events per table, operation and UTC day."""
    ch = all_changes(spark, root).withColumn("day", utc_day("event_ts_ms"))
    return ch.groupBy("table", "op", "day").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_lsn").alias("events"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once: copies, distinct deliveries, span."""
    g = all_changes(spark, root).groupBy("table", F.col("source_lsn").alias("lsn")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("kafka_ts").alias("deliveries"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )
    return g.filter(F.col("copies") > 1)


def _lag_ms() -> F.Column:
    return timestamp_to_epoch_ms("kafka_ts") - F.col("event_ts_ms")


def late_arrival_report(spark: SparkSession, root: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per table and event day: events, those published over an hour late, worst lag."""
    ch = all_changes(spark, root).filter(F.col("event_ts_ms").isNotNull())
    first = ch.groupBy("table", "source_lsn").agg(F.min("kafka_ts").alias("kafka_ts"), F.min_by("event_ts_ms", "kafka_ts").alias("event_ts_ms"))
    lag = first.select("table", utc_day("event_ts_ms").alias("day"), _lag_ms().alias("lag"))
    return lag.groupBy("table", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("lag") > late_ms).alias("late"), F.max("lag").alias("max_lag_ms")
    )


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile publish lag per table.

    ``percentile_approx`` keeps a bounded summary per task and returns
    values that occur in the data, with rank error about 1/accuracy.
    """
    lag = all_changes(spark, root).filter(F.col("event_ts_ms").isNotNull()).select("table", _lag_ms().alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    g = lag.groupBy("table").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("table", "rows", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def approx_changed_keys_per_day(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct keys changed per table and UTC day.

    A mergeable HLL sketch per group (about 1% error at ``lg_k`` 14); small
    groups stay in the sketch's exact list mode.
    """
    ch = all_changes(spark, root, with_key=True).filter(F.col("event_ts_ms").isNotNull() & F.col("key").isNotNull())
    g = ch.groupBy("table", utc_day("event_ts_ms").alias("day")).agg(F.hll_sketch_agg("key", lg_k).alias("sk"))
    return g.select("table", "day", F.hll_sketch_estimate("sk").cast("bigint").alias("keys"))


def approx_hot_keys(spark: SparkSession, root: str, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Keys holding more than ``share`` of a table's change rows, with estimated counts.

    One frequent-items summary per table and task, so a single pass finds them
    all. Estimates are off by a few rows in ``tracked`` at most; keys that may
    just reach the share are returned too.
    """
    most = F.expr(f"approx_top_k(key, {int(2 / share)}, {tracked})")
    keyed = all_changes(spark, root, cols=("table",), with_key=True)
    found = keyed.groupBy("table").agg(F.count(F.lit(1)).alias("n"), most.alias("top"))
    each = found.select("table", "n", F.explode("top").alias("k")).select("table", "n", F.col("k.item").alias("key"), F.col("k.count").alias("rows"))
    return each.where(F.col("rows") > (share - 10 / tracked) * F.col("n")).drop("n")


def routed_changes(spark: SparkSession, root: str, include: tuple[str, ...] = ("public.orders", "public.items"), prefix: str = "shopdb") -> DataFrame:
    """Log positions of allow-listed tables' events with their topic names."""
    ch = all_changes(spark, root, cols=("source_schema", "source_table", "source_lsn"))
    return route_changes(ch, set(include), prefix).select(F.col("source_lsn").alias("lsn"), "topic").distinct()


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Current child rows whose parent is not current: lines, payments and
    shipments without an order, orders without a customer."""
    from ..operators.changes import current_images
    from ..operators.joins import salted_join
    from ..specs import ITEMS, ORDERS, PAYMENTS, SHIPPINGS
    from .gold import hot_customer_ids, hot_order_ids

    cur = {s.name: current_images(read_changes(spark, root, s), s) for s in ALL_TABLES}
    orders = cur["orders"].select("order_id")
    hot_o = hot_order_ids(spark, root)
    parts = []
    for s in (ITEMS, PAYMENTS, SHIPPINGS):
        child = cur[s.name].select(F.col(s.key).alias("child_id"), "order_id")
        lost = salted_join(child, orders, "order_id", "left_anti", hot_o)
        parts.append(lost.select(F.lit(s.name).alias("child_table"), "child_id", F.col("order_id").alias("parent_id")))
    o = cur["orders"].select(F.col("order_id").alias("child_id"), "customer_id")
    lost = salted_join(o, cur["customers"].select("customer_id"), "customer_id", "left_anti", hot_customer_ids(spark, root))
    parts.append(lost.select(F.lit(ORDERS.name).alias("child_table"), "child_id", F.col("customer_id").alias("parent_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
