"""The star schema behind the wide table: facts without fan-out, tied to dimensions.

The wide table repeats an order's total for every combination of its lines, payments
and shipments. Here each of these is a fact of its own, so sums need no correction,
and each fact names the version of the customer that was in force when the order
was placed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .. import session as S
from ..functions.time import epoch_ms_to_timestamp
from ..operators.changes import current_images, distinct_events, keep_after_images
from ..operators.joins import salted_join
from ..operators.sequence import version_at
from ..sources.lake import read_changes
from ..sources.snapshots import new_version, publish, read_snapshot
from ..specs import CUSTOMERS, ITEMS, MONEY, ORDERS, PAYMENTS, SHIPPINGS, TableSpec
from .gold import hot_customer_ids, hot_order_ids

FACTS = ("orders", "items", "payments", "shippings")
_COMMON = ("fact_id", "order_id", "order_date", "customer_version", "amount")


def product_key() -> Column:
    """A key for an item name and category, nulls told apart from texts."""
    return F.sha2(F.to_json(F.struct("item_name", "category")), 256)


def customer_versions(changes: DataFrame) -> DataFrame:
    """The customer dimension: every image of a customer, named by its log position."""
    images = distinct_events(keep_after_images(changes, CUSTOMERS).where("event_ts_ms IS NOT NULL"))
    return images.select(
        F.col("source_lsn").alias("customer_version"),
        *[F.col(f"after_{f}").alias(f) for f in CUSTOMERS.field_names],
        "event_ts_ms",
        epoch_ms_to_timestamp("event_ts_ms").alias("valid_from"),
    )


def order_facts(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Current orders, each with its customer's version when it was placed.

    An order older than its customer's history, or without a time, gets the first version.
    """
    changes = read_changes(spark, root, ORDERS)
    placed = keep_after_images(changes, ORDERS).groupBy(F.col(ORDERS.after_key).alias("order_id")).agg(F.min("event_ts_ms").alias("at"))
    orders = current_images(changes, ORDERS).select("order_id", "customer_id", "order_date", "total_amount", "status")
    known = customers.select("customer_id", F.col("event_ts_ms").alias("at"), F.col("customer_version").alias("source_lsn"), F.col("customer_version").alias("version"))
    first = known.groupBy("customer_id").agg(F.min_by("version", F.struct("at", "source_lsn")).alias("first_version"))
    then = version_at(orders.join(placed, "order_id"), known, "customer_id")
    return salted_join(then, first, "customer_id", "left", hot_customer_ids(spark, root)).select(
        F.col("order_id").alias("fact_id"),
        "order_id",
        "order_date",
        F.coalesce("version", "first_version").alias("customer_version"),
        F.col("total_amount").alias("amount"),
        "status",
    )


def _child_facts(spark: SparkSession, root: str, s: TableSpec, orders: DataFrame, amount: Column, *more: Column | str) -> DataFrame:
    """Current rows of a table below orders, with date and customer version of their order."""
    rows = current_images(read_changes(spark, root, s), s).select(F.col(s.key).alias("fact_id"), "order_id", amount.cast(MONEY).alias("amount"), *more)
    joined = salted_join(rows, orders.select("order_id", "order_date", "customer_version"), "order_id", "left", hot_order_ids(spark, root))
    return joined.select(*_COMMON, *[c for c in joined.columns if c not in _COMMON])


def require_keys(facts: list[DataFrame], dimension: DataFrame, key: str) -> None:
    """Raise if a fact names a key that its dimension lacks."""
    used = reduce(DataFrame.unionByName, [f.select(key).where(F.col(key).isNotNull()).distinct() for f in facts])
    lost = used.join(dimension, key, "left_anti").first()
    if lost is not None:
        raise RuntimeError(f"no row of the dimension has {key} {lost[0]}")


def build_star(spark: SparkSession, root: str, out: str) -> None:
    """Write four fact tables and two dimensions under ``out``.

    Readers find the new tables only after all keys were checked; a run that fails
    leaves the old ones in place.
    """
    versions: dict[str, str] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        versions[name] = new_version(f"{out}/{name}")
        df.write.mode("errorifexists").parquet(versions[name])
        return spark.read.parquet(versions[name])

    customers = store("dim_customers", customer_versions(read_changes(spark, root, CUSTOMERS)))
    orders = store("fact_orders", order_facts(spark, root, customers))
    items = store("fact_items", _child_facts(spark, root, ITEMS, orders, F.col("price"), product_key().alias("product_key")))
    payments = store("fact_payments", _child_facts(spark, root, PAYMENTS, orders, F.col("payment_amount"), "payment_method"))
    shippings = store("fact_shippings", _child_facts(spark, root, SHIPPINGS, orders, F.lit(None), "shipping_method"))
    names = current_images(read_changes(spark, root, ITEMS), ITEMS).select("item_name", "category").distinct()
    products = store("dim_products", names.select(product_key().alias("product_key"), "item_name", "category"))

    require_keys([orders, items, payments, shippings], customers, "customer_version")
    require_keys([items], products, "product_key")
    for name, version in versions.items():
        publish(spark, f"{out}/{name}", version)


def star_schema_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the star schema and return all its facts: kind, key, order, date, customer version and amount."""
    out = out or S.new_run_dir(spark, "star")
    build_star(spark, root, out)
    facts = [read_snapshot(spark, f"{out}/fact_{name}").select(F.lit(name).alias("fact"), *_COMMON) for name in FACTS]
    return reduce(DataFrame.unionByName, facts)
