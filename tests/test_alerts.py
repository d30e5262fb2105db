"""Alerts for unpaid orders, each once, also across a restart. All events are made up."""

import datetime as dt

from pyspark.sql import functions as F

from changelake import session as S
from changelake.plans.streams import run_unpaid_orders
from changelake.specs import ORDERS, PAYMENTS, change_schema

HOUR = 3_600_000
START = 1_750_000_000_000


def land(spark, folder, s, events):
    """Change rows of (order, op, hours since the start, log position), delivered as they happen."""
    df = spark.createDataFrame([(o, op, float(h), lsn) for o, op, h, lsn in events], "after_order_id long, op string, hours double, source_lsn long")
    time = (F.lit(START) + F.col("hours") * HOUR).cast("long")
    df = df.withColumn("event_ts_ms", time).withColumn("kafka_ts", F.timestamp_millis("event_ts_ms"))
    columns = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in change_schema(s)]
    df.select(*columns).coalesce(1).write.mode("append").parquet(folder)


def test_an_alert_comes_once_when_it_falls_due(spark):
    run = S.new_run_dir(spark, "alerts")
    landed = {s.name: f"{run}/{s.name}" for s in (ORDERS, PAYMENTS)}
    # Order 1 is paid at the last moment, 2 too late, 3 never; 4 was paid before it was inserted again.
    slices = [
        ([(1, "c", 0, 1), (2, "c", 1, 2), (3, "c", 2, 3), (3, "c", 2, 3)], [(4, "c", 1, 90)]),
        ([(4, "c", 30, 4), (3, "c", 2, 3), (5, "u", 31, 5)], [(1, "c", 24, 91), (2, "u", 25.1, 92)]),
        ([(6, "u", 24 * 6, 6)], [(6, "c", 24 * 6, 93)]),
        ([(6, "u", 24 * 30, 7)], [(6, "c", 24 * 30, 94)]),
    ]
    seen = []
    for orders, payments in slices:  # each slice is a run of its own
        land(spark, landed["orders"], ORDERS, orders)
        land(spark, landed["payments"], PAYMENTS, payments)
        seen.append(sorted(r["lsn"] for r in run_unpaid_orders(spark, landed, run).collect()))
    assert seen == [[], [], [2, 3], [2, 3, 4]]
    due = {r["lsn"]: r["due_at"] - r["placed_at"] for r in spark.read.parquet(f"{run}/alerts").collect()}
    assert set(due.values()) == {dt.timedelta(hours=24)}
