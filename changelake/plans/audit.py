"""Checks of the wide table against the source tables, order by order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.changes import current_images
from ..operators.compare import row_counts
from ..operators.gold import keep_newest_per_key
from ..operators.joins import hot_keys, salted_join
from ..sources.lake import read_changes, read_table
from ..specs import CUSTOMERS, GOLD_NAMES, ITEMS, ORDERS, PAYMENTS, SHIPPINGS, TableSpec
from .gold import gold_rows, hot_customer_ids, hot_order_ids
from .silver import read_current

LATE_MS = 3_600_000
CHILDREN = (ITEMS, PAYMENTS, SHIPPINGS)


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose rows in the warehouse differ from what the source tables say now, deletes applied.

    Of each order, the rows of its newest load count. The load time is not
    compared, and equal rows count once.
    """
    wide = read_table(spark, root, "wide_orders")
    loaded = keep_newest_per_key(wide, "order_id", "updated_at", hot_keys(wide.select("order_id"), "order_id"))
    source = gold_rows(spark, root, read_current(spark, root, deletes="apply"))
    rows = row_counts(source, loaded, "order_id", [c for c in GOLD_NAMES if c != "updated_at"])
    per_order = rows.groupBy("order_id").agg(
        F.max(F.col("n_left") > 0).alias("in_source"),
        F.max(F.col("n_right") > 0).alias("in_warehouse"),
        F.count_if(F.col("n_right") == 0).alias("missing_rows"),
        F.count_if(F.col("n_left") == 0).alias("surplus_rows"),
    )
    verdict = F.when(~F.col("in_warehouse"), "missing").when(~F.col("in_source"), "surplus").otherwise("changed")
    return per_order.where("missing_rows + surplus_rows > 0").select("order_id", verdict.alias("verdict"), "missing_rows", "surplus_rows")


def _late(changes: DataFrame) -> DataFrame:
    """Change rows with a flag for those delivered more than an hour after they happened."""
    lag = F.unix_micros("kafka_ts") - 1000 * F.col("event_ts_ms")
    return changes.withColumn("late", F.coalesce(lag > 1000 * LATE_MS, F.lit(False)))


def _without_late(changes: DataFrame, s: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Current rows as if no late change had come, and the orders for which that makes a difference."""
    marked = _late(changes)
    before = current_images(marked.where(~F.col("late")), s)
    # Only where a late change is the newest one does the current row depend on it.
    moved = current_images(marked, s, carry=("late",)).where("late").select(s.key, "order_id")
    left = before.join(moved.select(s.key), s.key, "left_semi").select("order_id")
    return before, moved.select("order_id").unionByName(left)


def late_update_impact(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose wide rows change once late changes of their lines, payments and shipments are replayed.

    Only the orders that a late change touches are built, once without the late
    changes and once with them. Equal rows count as often as they occur.
    """
    now = read_current(spark, root)
    before, touched = dict(now), []
    for s in CHILDREN:
        before[s.name], orders = _without_late(read_changes(spark, root, s), s)
        touched.append(orders)
    touched = reduce(DataFrame.unionByName, touched).where("order_id IS NOT NULL").distinct().checkpoint()
    hot = hot_order_ids(spark, root), hot_customer_ids(spark, root)

    def build(current: dict[str, DataFrame]) -> DataFrame:
        of_touched = {s.name: salted_join(current[s.name], touched, "order_id", "left_semi", hot[0]) for s in (ORDERS, *CHILDREN)}
        return gold_rows(spark, root, {CUSTOMERS.name: current[CUSTOMERS.name], **of_touched}, hot=hot)

    rows = row_counts(build(before), build(now), "order_id", list(GOLD_NAMES))
    total = lambda c: F.sum(c).cast("bigint")
    per_order = rows.groupBy("order_id").agg(
        total("n_left").alias("rows_before"),
        total("n_right").alias("rows_after"),
        total(F.greatest(F.col("n_left") - F.col("n_right"), F.lit(0))).alias("removed"),
        total(F.greatest(F.col("n_right") - F.col("n_left"), F.lit(0))).alias("added"),
    )
    return per_order.where("removed + added > 0")
