"""Erasing the personal data of customers who were deleted at the source.

The change history keeps every image of a customer, silver their last one, and
the warehouse their name on each order. A run cleans all three. Tables of the lake
are inputs and stay as they are: cleaned versions are snapshots in a store, and
stand in for them from the first run on. The versions they replace can no longer
be reached through the store or the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .. import session as S
from ..operators.changes import current_images, event_key, latest_events, with_later_fields
from ..operators.joins import hot_keys, salted_join
from ..sources.lake import Lake, read_changes
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.warehouse import ParquetWarehouse
from ..specs import CUSTOMERS, GOLD_NAMES, ORDERS
from .gold import warehouse_of

PERSONAL = tuple(c for c in GOLD_NAMES if c.startswith("customer_"))
HISTORIES = (CUSTOMERS.change_table, f"{CUSTOMERS.change_table}_v2")


@dataclass
class CustomerStore:
    """The customers' histories and current rows, each as last cleaned."""

    spark: SparkSession
    root: str
    folder: str

    def history(self, name: str) -> DataFrame:
        """One part of the history: its cleaned version, or the lake's table before the first run."""
        cleaned = f"{self.folder}/{name}"
        return read_snapshot(self.spark, cleaned) if S.path_exists(self.spark, cleaned) else self.spark.read.parquet(Lake(self.root).path(name))

    def histories(self) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(self.history, HISTORIES))

    @property
    def current(self) -> str:
        return f"{self.folder}/{CUSTOMERS.snapshot_name}"


def deleted_customers(history: DataFrame) -> DataFrame:
    """Keys whose newest event is a delete; a customer inserted again is not among them."""
    return latest_events(history, CUSTOMERS).where("op = 'd' AND key IS NOT NULL").select(F.col("key").alias("customer_id"))


def _image_fields(history: DataFrame) -> list[str]:
    """Columns of the row images, without the keys."""
    return [c for c in history.columns if c.startswith(("before_", "after_")) and c not in (CUSTOMERS.before_key, CUSTOMERS.after_key)]


def _any_value(columns: list[str]) -> Column:
    return reduce(Column.__or__, [F.col(c).isNotNull() for c in columns])


def without_images(history: DataFrame, customers: DataFrame) -> DataFrame:
    """The history with only the key left in images of the given customers; operations, sources and times stay."""
    keyed = history.withColumn("customer_id", event_key(CUSTOMERS))
    hot = hot_keys(keyed.select("customer_id"), "customer_id")
    marked = salted_join(keyed, customers.withColumn("__gone", F.lit(True)), "customer_id", "left", hot)
    fields = _image_fields(history)
    return marked.select(*[F.when(F.col("__gone").isNull(), F.col(c)).alias(c) if c in fields else c for c in history.columns])


def erase_deleted_customers(store: CustomerStore, orders: DataFrame, warehouse: ParquetWarehouse) -> list[str]:
    """Clean histories, current customers and warehouse; returns what was written anew.

    ``orders`` is the orders' change history: an order belongs to every customer
    that one of its images names. What holds no such data is left alone, so a
    second run writes nothing, and one that was cut short is finished by the next.
    """
    spark, written = store.spark, []
    gone = deleted_customers(store.histories()).checkpoint()
    for name in HISTORIES:
        history = store.history(name)
        filled = history.where(_any_value(_image_fields(history))).select(event_key(CUSTOMERS).alias("customer_id"))
        if not filled.join(gone, "customer_id", "left_semi").isEmpty():
            write_snapshot(spark, without_images(history, gone), f"{store.folder}/{name}", keep_last=False)
            written.append(name)
    stored = S.path_exists(spark, store.current)
    if not stored or not read_snapshot(spark, store.current).join(gone, "customer_id", "left_semi").isEmpty():
        history = store.histories()
        rows = current_images(history, with_later_fields(CUSTOMERS, history)).join(gone, "customer_id", "left_anti")
        write_snapshot(spark, rows, store.current, keep_last=False)
        written.append(CUSTOMERS.snapshot_name)
    named = orders.select(F.col(ORDERS.after_key).alias("order_id"), F.col("after_customer_id").alias("customer_id")).where("order_id IS NOT NULL")
    theirs = salted_join(named, gone, "customer_id", "left_semi", hot_keys(named, "customer_id")).select("order_id").distinct().checkpoint()
    return written + warehouse.blank(theirs, PERSONAL)


def customer_erasure(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The warehouse table after deleted customers were erased from history, current rows and warehouse."""
    out = out or S.new_run_dir(spark, "erasure")
    warehouse = warehouse_of(spark, root, f"{out}/warehouse")
    erase_deleted_customers(CustomerStore(spark, root, f"{out}/customers"), read_changes(spark, root, ORDERS), warehouse)
    return warehouse.read()
