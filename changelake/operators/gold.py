"""Building the warehouse wide table from current snapshots.

Gold has one row per order x order line x matched payment x matched
shipment: orders join their lines (inner), customer (left), payments (left)
and shipments (left). The customer join runs first, on the orders, because
orders are far fewer than fan-out rows; the three ``order_id`` joins then
share one partitioning, so the fan-out is never reshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..specs import GOLD_NAMES
from .joins import SALT, HotKeys, salt_replicate, salt_spread, salted_join

GRAIN_KEYS = ("item_id", "payment_id", "shipping_id", "customer_id")


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("total_amount").alias("order_total_amount"),
        "updated_at",
    )


def _customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_name",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
        F.col("registration_date").alias("customer_registration_date"),
    )


def _items(items: DataFrame) -> DataFrame:
    return items.select(
        "order_id",
        "item_id",
        "item_name",
        F.col("category").alias("item_category"),
        F.col("price").alias("item_price"),
    )


def join_order_items(orders: DataFrame, items: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Orders inner-joined to their lines; orders without lines vanish."""
    o = orders.select("order_id", "customer_id", "total_amount")
    i = items.select("item_id", "order_id", "price")
    return salted_join(i, o, "order_id", "inner", hot).select(
        "order_id", "item_id", "customer_id", "total_amount", "price"
    )


def join_customers(orders: DataFrame, customers: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Orders left-joined to their customer; unknown customers give nulls."""
    o = orders.select("order_id", "customer_id")
    c = customers.select("customer_id", "customer_name", "city", "state", "country", "registration_date")
    return salted_join(o, c, "customer_id", "left", hot).select(
        "order_id", "customer_id", "customer_name", "city", "state", "country", "registration_date"
    )


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders left-joined to their payments, one row per payment."""
    o = orders.select("order_id")
    p = payments.select("order_id", "payment_id", "payment_amount", "payment_method")
    return o.join(p, "order_id", "left")


def join_shippings(orders: DataFrame, shippings: DataFrame) -> DataFrame:
    """Orders left-joined to their shipments, one row per shipment."""
    o = orders.select("order_id")
    s = shippings.select("order_id", "shipping_id", "shipping_method")
    return o.join(s, "order_id", "left")


def wide_rows(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    shippings: DataFrame,
    hot_orders: HotKeys | None = None,
    hot_customers: HotKeys | None = None,
) -> DataFrame:
    """All joined columns of gold plus the grain keys, before projection.

    ``orders`` must carry ``updated_at``. ``hot_orders`` are order ids with
    many lines: their lines are spread over salts, and the one
    order row, its payments and its shipments are copied per salt, so the
    fan-out of a huge order is produced by many tasks.
    """
    oc = salted_join(_orders(orders), _customers(customers), "customer_id", "left", hot_customers)
    i = _items(items)
    p = payments.select("order_id", "payment_id", "payment_amount", "payment_method")
    s = shippings.select("order_id", "shipping_id", "shipping_method")
    if hot_orders is not None:
        i = salt_spread(i, "order_id", hot_orders, by=["item_id"])
        oc = salt_replicate(oc, "order_id", hot_orders)
        p = salt_replicate(p, "order_id", hot_orders)
        s = salt_replicate(s, "order_id", hot_orders)
        on = ["order_id", SALT]
    else:
        on = ["order_id"]
    j = i.join(oc, on, "inner").join(p, on, "left").join(s, on, "left")
    return j.drop(SALT) if hot_orders is not None else j


def gold_project(joined: DataFrame, grain_keys: bool = False) -> DataFrame:
    """The warehouse's 15 columns in its order, optionally with grain keys."""
    cols = list(GOLD_NAMES)
    if grain_keys:
        cols = cols[:1] + list(GRAIN_KEYS) + cols[1:]
    return joined.select(*cols)


def high_water_mark(gold: DataFrame) -> DataFrame:
    """One row: the greatest ``updated_at`` already loaded (null if none)."""
    return gold.agg(F.max("updated_at").alias("mark"))


def incremental_filter(orders: DataFrame, mark) -> DataFrame:
    """Orders strictly newer than the mark (epoch microseconds); no mark keeps every order."""
    if mark is None:
        return orders
    return orders.filter(F.col("updated_at") > F.timestamp_micros(F.lit(mark)))


def keep_newest_per_key(df: DataFrame, key: str, version: str, hot: HotKeys | None = None) -> DataFrame:
    """Rows whose ``version`` equals the greatest one of their key.

    Nulls are lowest; a key whose versions are all null keeps all its rows.
    The maximum is a map-side combined aggregate joined back to the rows,
    so a key with many rows does not land in one window task.
    """
    newest = df.groupBy(key).agg(F.max(version).alias("__newest"))
    j = salted_join(df, newest, key, "inner", hot)
    return j.filter(F.col(version).eqNullSafe(F.col("__newest"))).drop("__newest")


def collapse_gold_versions(gold: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Hide rows superseded by a later append of the same order; drop repeats."""
    newest = keep_newest_per_key(gold.select(*GOLD_NAMES), "order_id", "updated_at", hot)
    return newest.dropDuplicates(list(GOLD_NAMES))
