"""Multi-step jobs, connectors and streams against reference SQL."""

import pytest

from changelake import session as S
from changelake.plans import pipeline, streams


def test_a_state_grown_by_the_day_is_kept_once(spark):
    folder, keys = S.new_run_dir(spark, "daily-state"), ["key"]
    state = pipeline.DailyState(spark, folder, keys)
    columns = "key long, op string, event_ts_ms long, source_lsn long, kafka_ts timestamp"
    for day in range(12):  # keys 0 to 9 change daily, and each day a late event of key 0 loses
        rows = [(k, "u", day, day, None) for k in range(10)] + [(0, "late", day - 5, 100 + day, None)]
        state.merge(spark.createDataFrame(rows, columns), f"day-{day}")
    assert sorted((r["key"], r["op"], r["event_ts_ms"]) for r in state.read().collect()) == [(k, "u", 11) for k in range(10)]
    kept = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    assert kept.count() <= 20


def test_an_order_version_loads_once_it_has_a_line(spark):
    day = pipeline.DAY_MS
    orders = [
        (1, 7, 10, None),  # has a line at once
        (2, 7, 20, None),  # gets its first line on day 2
        (3, 8, 30, day + 5),  # replaced on day 1, before its line comes
        (3, 8, day + 5, None),
        (4, 8, day, None),  # its line moved on before the day was over
        (5, None, -3 * day, None),  # from before the first round
        (6, 9, 40, 50),  # replaced within the day
        (6, 9, 50, None),
    ]
    lines = [(1, 5, None), (1, 2 * day, None), (2, 2 * day + 1, None), (3, 3 * day, None), (4, day + 1, day + 2), (5, -2 * day, None), (6, 1, None)]
    due = pipeline.loading_rounds(
        spark.createDataFrame(orders, "order_id long, customer_id long, event_ts_ms long, valid_to_ms long"),
        spark.createDataFrame(lines, "order_id long, event_ts_ms long, valid_to_ms long"),
        0,
    )
    assert sorted((r["order_id"], r["round"]) for r in due.collect()) == [(1, 0), (2, 2), (3, 3), (5, 0), (6, 0)]
