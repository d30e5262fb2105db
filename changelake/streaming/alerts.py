"""Alerts about what did not happen in time.

An order without a payment is known only once time has passed it by. Both
change streams carry event time; a left outer join over a time range holds each
placing until no payment can fall due for it any more, and then lets it out
unmatched, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.time import epoch_ms_to_timestamp
from ..session import ship_package
from ..specs import OP_CREATE
from .state import first_deliveries


def _timed(changes: DataFrame, time: str, lateness: str, *columns) -> DataFrame:
    """Events of a known order with their event time, which may be ``lateness`` behind the newest."""
    known = changes.where(F.col("event_ts_ms").isNotNull() & F.col("after_order_id").isNotNull())
    return known.select(*columns, epoch_ms_to_timestamp("event_ts_ms").alias(time)).withWatermark(time, lateness)


def unpaid_orders(orders: DataFrame, payments: DataFrame, within: str = "24 hours", lateness: str = "4 days") -> DataFrame:
    """New orders that get no payment ``within`` a time of being placed.

    Both inputs are streams of change rows in delivery order; events may be up to
    ``lateness`` late. Each insert of an order is a placing, so an order inserted
    again is due again; redeliveries are not. Any payment event of the order from
    the placing until it is due counts, whatever its amount. An alert comes out
    when event time on both streams has passed the due time by ``lateness``, and is
    never withdrawn.
    """
    ship_package(orders.sparkSession)
    first = orders.repartition("source_lsn").mapInArrow(first_deliveries, orders.schema)
    fields = [F.col("source_lsn").alias("lsn"), F.col("after_order_id").alias("order_id"), F.col("after_customer_id").alias("customer_id")]
    seen = _timed(first, "placed_at", lateness, *fields, F.col("after_total_amount").alias("total_amount"), "op")
    # Every event moves time on. A filter that reads the event time stays behind the watermark.
    placed = seen.where(F.when(F.col("op") == OP_CREATE, F.col("placed_at")).isNotNull())
    placed = placed.dropDuplicatesWithinWatermark(["lsn"]).drop("op")
    paid = _timed(payments, "paid_at", lateness, F.col("after_order_id").alias("paid_order"))
    due = F.col("placed_at") + F.expr(f"INTERVAL {within}")
    in_time = (F.col("order_id") == F.col("paid_order")) & (F.col("paid_at") >= F.col("placed_at")) & (F.col("paid_at") <= due)
    waiting = placed.join(paid, in_time, "left").where(F.col("paid_order").isNull())
    return waiting.select("lsn", "order_id", "customer_id", "total_amount", "placed_at", due.alias("due_at"))
