"""Chunked neighbours for hot keys equal plain per-key windows."""

import pytest
from pyspark.sql import Window, functions as F

from changelake.operators.joins import _KEY, SHARES, HotKeys
from changelake.operators.sequence import carry_last, neighbour


@pytest.fixture(scope="module")
def history(spark):
    # Made-up histories: key 1 is hot (3000 rows), keys 2-40 have a few rows;
    # some times are null, some values are null.
    rows = []
    for i in range(3000):
        rows.append((1, None if i % 997 == 0 else 1000 + i * 3, i, None if i % 5 else f"v{i}"))
    for k in range(2, 41):
        for i in range(k % 7 + 1):
            rows.append((k, 500 + i * 11, 10_000 * k + i, f"k{k}-{i}" if i % 2 else None))
    rows.append((None, 5, 1, "nokey"))
    return spark.createDataFrame(rows, "key bigint, ts bigint, lsn bigint, val string")


def hot(spark, shares):
    """Key 1 with the given shares, and one key that has too few rows for its two."""
    return HotKeys(spark.createDataFrame([(1, shares), (7, 2)], f"{_KEY} long, {SHARES} int"), shares)


@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbour_equals_plain_window(spark, history, direction):
    w = Window.partitionBy("key").orderBy("ts", "lsn")
    step = F.lead if direction == "next" else F.lag
    want = history.withColumn("n", step(F.struct("ts", "val")).over(w))
    got = neighbour(history, "key", ["ts", "lsn"], ["ts", "val"], direction, hot=hot(spark, 7), out="n")
    cols = ["key", "ts", "lsn", "val", "n"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_carry_last_equals_plain_window(spark, history):
    w = Window.partitionBy("key").orderBy("ts", "lsn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = history.withColumn("c", F.last("val", ignorenulls=True).over(w))
    got = carry_last(history, "key", ["ts", "lsn"], "val", hot=hot(spark, 9), out="c")
    cols = ["key", "ts", "lsn", "val", "c"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_hot_key_is_spread_over_chunks(spark, history):
    from changelake.operators.sequence import CHUNK, chunked

    counts = chunked(history, "key", "ts", hot(spark, 8)).filter("key = 1").groupBy(CHUNK).count().collect()
    assert len(counts) == 8
    assert max(r["count"] for r in counts) < 3000 / 4
