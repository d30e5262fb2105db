"""Gold: the warehouse wide table, loaded incrementally from silver.

The daily load reads the warehouse's high-water mark (its greatest
``updated_at``), keeps current orders strictly newer than it, joins them to
their lines, customer, payments and shipments, and appends the fan-out rows.
Variants change which orders load (any child change, a lookback window),
rebuild everything with grain keys, or retract deleted orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import session as S
from ..operators.changes import latest_events, latest_per_key
from ..operators.gold import (
    collapse_gold_versions,
    gold_project,
    high_water_mark as mark_of,
    incremental_filter,
    join_customers,
    join_order_items,
    join_payments,
    join_shippings,
    wide_rows,
)
from ..operators.joins import HotKeys, hot_keys, salted_join
from ..sources.lake import Lake, read_changes, read_table
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.warehouse import ParquetWarehouse
from ..specs import GOLD_NAMES, GOLD_SCHEMA, ITEMS, ORDERS
from .silver import fresh_silver, read_current, read_silver, require_valid_snapshots


_HOT: dict[tuple, HotKeys] = {}


def _memo_hot(spark: SparkSession, root: str, table, column: str, alias: str) -> HotKeys:
    """Hot keys of one column, remembered for the session.

    A stale list never changes a result (salting is exact for any list of
    keys); it only spreads other keys than the hottest ones.
    """
    memo = (spark.sparkContext.applicationId, root, table.name, column, spark.conf.get("spark.sql.shuffle.partitions"))
    if memo not in _HOT:
        df = read_changes(spark, root, table).select(F.col(column).alias(alias))
        _HOT[memo] = hot_keys(df, alias)
    return _HOT[memo]


def hot_order_ids(spark: SparkSession, root: str) -> HotKeys:
    """Orders holding a large share of order-line events (spread in joins)."""
    return _memo_hot(spark, root, ITEMS, "after_order_id", "order_id")


def hot_customer_ids(spark: SparkSession, root: str) -> HotKeys:
    """Customers holding a large share of order events (spread in joins)."""
    return _memo_hot(spark, root, ORDERS, "after_customer_id", "customer_id")


def gold_rows(
    spark: SparkSession,
    root: str,
    current: dict[str, DataFrame] | None = None,
    orders: DataFrame | None = None,
    grain_keys: bool = False,
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Fan-out rows of ``orders`` (default: every current order)."""
    cur = current or read_current(spark, root)
    hot_o, hot_c = hot if hot is not None else (hot_order_ids(spark, root), hot_customer_ids(spark, root))
    j = wide_rows(
        orders if orders is not None else cur["orders"],
        cur["items"],
        cur["customers"],
        cur["payments"],
        cur["shippings"],
        hot_orders=hot_o,
        hot_customers=hot_c,
    )
    return gold_project(j, grain_keys=grain_keys)


def warehouse_of(spark: SparkSession, root: str, folder: str | None = None) -> ParquetWarehouse:
    """A Parquet warehouse whose existing rows are the lake's ``wide_orders``."""
    return ParquetWarehouse(spark, folder or S.new_run_dir(spark, "warehouse"), [Lake(root).wide_orders])


def _empty_gold(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GOLD_SCHEMA)


def incremental_load(
    spark: SparkSession,
    silver: str,
    warehouse,
    mark=None,
    mark_from_warehouse: bool = True,
    load_id: str | None = None,
) -> DataFrame:
    """Append the fan-out rows of orders newer than the mark; return them.

    Current state comes from the snapshots stored under ``silver``; one with a
    null or repeated key stops the load. The mark is read from the warehouse
    unless the caller holds it (a retry must reuse the mark of its first
    attempt). When no order passes the mark, nothing is committed and an empty
    result is returned.
    """
    require_valid_snapshots(spark, silver)
    if mark_from_warehouse:
        mark = warehouse.mark()
    cur = read_silver(spark, silver)
    hot = tuple(hot_keys(cur[t].select(key), key) for t, key in (("items", "order_id"), ("orders", "customer_id")))
    rows = gold_rows(spark, silver, cur, incremental_filter(cur["orders"], mark), hot=hot)
    return _written(spark, warehouse, warehouse.append(rows, load_id), rows)


def _written(spark: SparkSession, warehouse, written, rows: DataFrame) -> DataFrame:
    """The rows a load committed: read back from its Parquet load folder
    (empty when nothing was committed); for other targets, the rows sent."""
    if isinstance(warehouse, ParquetWarehouse):
        if written is None:
            return _empty_gold(spark)
        return spark.read.schema(GOLD_SCHEMA).parquet(written).select(*GOLD_NAMES)
    return rows


def gold_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily run: rebuild silver, load gold from it; returns the appended rows."""
    return incremental_load(spark, fresh_silver(spark, root), warehouse_of(spark, root))


def gold_project_all(spark: SparkSession, root: str) -> DataFrame:
    """Every current order's fan-out rows in the warehouse layout."""
    return gold_rows(spark, root)


def order_items(spark: SparkSession, root: str) -> DataFrame:
    cur = read_current(spark, root, tables=(ORDERS, ITEMS))
    return join_order_items(cur["orders"], cur["items"], hot_order_ids(spark, root))


def order_customers(spark: SparkSession, root: str) -> DataFrame:
    from ..specs import CUSTOMERS

    cur = read_current(spark, root, tables=(ORDERS, CUSTOMERS))
    return join_customers(cur["orders"], cur["customers"], hot_customer_ids(spark, root))


def order_payments(spark: SparkSession, root: str) -> DataFrame:
    from ..specs import PAYMENTS

    cur = read_current(spark, root, tables=(ORDERS, PAYMENTS))
    return join_payments(cur["orders"], cur["payments"])


def order_shippings(spark: SparkSession, root: str) -> DataFrame:
    from ..specs import SHIPPINGS

    cur = read_current(spark, root, tables=(ORDERS, SHIPPINGS))
    return join_shippings(cur["orders"], cur["shippings"])


def warehouse_mark(spark: SparkSession, root: str) -> DataFrame:
    """One row: the warehouse's greatest ``updated_at`` (null if none)."""
    wh = ParquetWarehouse(spark, S.new_run_dir(spark, "warehouse"), [Lake(root).wide_orders])
    return mark_of(wh.read())


def orders_past_mark(spark: SparkSession, root: str) -> DataFrame:
    """Current orders strictly newer than the warehouse mark."""
    mark = warehouse_of(spark, root).mark()
    cur = read_current(spark, root, tables=(ORDERS,))
    return incremental_filter(cur["orders"], mark).select("order_id", "updated_at")


def gold_empty_guard(spark: SparkSession, root: str) -> DataFrame:
    """One row: whether an incremental run has anything to append."""
    mark = warehouse_of(spark, root).mark()
    cur = read_current(spark, root, tables=(ORDERS,))
    has_new = mark is None or not incremental_filter(cur["orders"], mark).isEmpty()
    return spark.createDataFrame([(bool(has_new),)], "has_new boolean")


def order_versions_any_change(cur: dict[str, DataFrame], hot_customers: HotKeys | None = None) -> DataFrame:
    """Current orders with ``updated_at`` raised to the newest change of the
    order, its lines, payments, shipments or customer (nulls ignored).

    Per-order maxima are map-side combined aggregates, so an order with many
    lines costs one partial row per task.
    """
    def newest(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.max("updated_at").alias(name))

    o = cur["orders"]
    c = cur["customers"].select("customer_id", F.col("updated_at").alias("cust_u"))
    oc = salted_join(o, c, "customer_id", "left", hot_customers)
    v = (
        oc.join(newest(cur["items"], "items_u"), "order_id", "left")
        .join(newest(cur["payments"], "pay_u"), "order_id", "left")
        .join(newest(cur["shippings"], "ship_u"), "order_id", "left")
    )
    version = F.greatest("updated_at", "items_u", "pay_u", "ship_u", "cust_u")
    return v.select(*[c for c in o.columns if c != "updated_at"], version.alias("updated_at"))


def gold_incremental_any_change(spark: SparkSession, root: str) -> DataFrame:
    """Incremental gold where any child or customer change re-appends the order."""
    wh = warehouse_of(spark, root)
    mark = wh.mark()
    cur = read_current(spark, root)
    hot = (hot_order_ids(spark, root), hot_customer_ids(spark, root))
    orders = incremental_filter(order_versions_any_change(cur, hot[1]), mark)
    rows = gold_rows(spark, root, cur, orders, hot=hot)
    return _written(spark, wh, wh.append(rows), rows)


def gold_incremental_lookback(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Incremental gold reaching back before the mark, then the collapsed view."""
    wh = warehouse_of(spark, root)
    mark = wh.mark()
    start = mark - lookback // dt.timedelta(microseconds=1) if mark is not None else None
    cur = read_current(spark, root)
    hot = (hot_order_ids(spark, root), hot_customer_ids(spark, root))
    wh.append(gold_rows(spark, root, cur, incremental_filter(cur["orders"], start), hot=hot))
    return collapse_gold_versions(wh.read(), hot[0])


def gold_full_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole wide table from current state, with grain keys, as a new table."""
    out = out or S.new_run_dir(spark, "gold-full")
    rows = gold_rows(spark, root, grain_keys=True).select(
        "order_id",
        "item_id",
        "payment_id",
        "shipping_id",
        "customer_id",
        "order_total_amount",
        "item_price",
        "payment_amount",
        "payment_method",
        "shipping_method",
        "customer_country",
        "updated_at",
    )
    write_snapshot(spark, rows, f"{out}/wide_orders_full")
    return read_snapshot(spark, f"{out}/wide_orders_full")


def deleted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order ids whose newest event is a delete."""
    latest = latest_events(read_changes(spark, root, ORDERS), ORDERS)
    return latest.filter(F.col("op") == "d").select(F.col("key").alias("order_id"))


def gold_remove_deleted_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The warehouse table after orders deleted at the source are retracted from it."""
    warehouse = warehouse_of(spark, root, out)
    warehouse.retract(deleted_orders(spark, root))
    return warehouse.read()


_SOURCES = ("orders", "items", "payments", "shippings", "customers")


def gold_stale_orders(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders whose current order, children or customer changed after
    the order's latest load: order_id, loaded_at, newest_change, source."""
    wide = read_table(spark, root, "wide_orders")
    loaded = wide.groupBy("order_id").agg(F.max("updated_at").alias("loaded_at"))
    cur = read_current(spark, root)
    hot_c = hot_customer_ids(spark, root)

    def per_order(df: DataFrame, rank: int) -> DataFrame:
        return df.groupBy("order_id").agg(F.max("updated_at").alias("u")).withColumn("src", F.lit(rank))

    o = cur["orders"]
    cust = salted_join(
        o.select("order_id", "customer_id"),
        cur["customers"].select("customer_id", F.col("updated_at").alias("u")),
        "customer_id",
        "inner",
        hot_c,
    ).select("order_id", "u", F.lit(4).alias("src"))
    changes = (
        o.select("order_id", F.col("updated_at").alias("u"), F.lit(0).alias("src"))
        .unionByName(per_order(cur["items"], 1))
        .unionByName(per_order(cur["payments"], 2))
        .unionByName(per_order(cur["shippings"], 3))
        .unionByName(cust)
        .filter(F.col("u").isNotNull())
    )
    newest = latest_per_key(changes, "order_id", [F.col("u").desc(), F.col("src").asc()])
    stale = loaded.join(newest, "order_id", "inner").filter(F.col("u") > F.col("loaded_at"))
    src = F.element_at(F.array(*[F.lit(s) for s in _SOURCES]), F.col("src") + 1)
    return stale.select("order_id", "loaded_at", F.col("u").alias("newest_change"), src.alias("source"))


def collapse_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse with superseded order versions and exact repeats hidden."""
    wide = read_table(spark, root, "wide_orders")
    return collapse_gold_versions(wide, hot_keys(wide.select("order_id"), "order_id"))
