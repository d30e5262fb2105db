"""Star schema, backfilled columns, price history and customer figures."""

import pytest

from changelake import session as S
from changelake.operators.sequence import version_at
from changelake.plans import backfill, star
from changelake.sources.snapshots import read_snapshot


def test_version_at_takes_the_last_one_not_after_each_point_of_a_hot_key(spark):
    versions = [(k, 10 * i, i, f"{k}-{i}") for k, n in ((1, 400), (2, 3)) for i in range(n)]
    points = [(1, 5 * i - 7, i) for i in range(900)] + [(2, 10, 1_000), (3, 10, 1_001), (None, 10, 1_002), (2, None, 1_003)]
    got = version_at(
        spark.createDataFrame(points, "k long, at long, point long"),
        spark.createDataFrame(versions, "k long, at long, source_lsn long, version string"),
        "k",
    )

    def by_hand(k, at):
        own = [v for v in versions if v[0] == k and at is not None and v[1] <= at]
        return max(own, key=lambda v: v[1:3])[3] if own else None

    assert {r["point"]: r["version"] for r in got.collect()} == {p: by_hand(k, at) for k, at, p in points}


def test_a_second_backfill_changes_nothing(spark, odd):
    out = S.new_run_dir(spark, "twice")
    first = backfill.gold_backfill_columns(spark, odd, out)
    again = backfill.gold_backfill_columns(spark, odd, out)
    assert again.columns == first.columns
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_a_star_with_lost_keys_is_not_published(spark, sf001, monkeypatch):
    out = S.new_run_dir(spark, "star")
    star.build_star(spark, sf001, out)
    products = read_snapshot(spark, f"{out}/dim_products")
    items = read_snapshot(spark, f"{out}/fact_items")
    assert products.count() == products.select("product_key").distinct().count() >= items.select("product_key").distinct().count()
    pointer = S.read_text(spark, f"{out}/fact_items/_current")
    monkeypatch.setattr(star, "customer_versions", lambda changes, real=star.customer_versions: real(changes).limit(0))
    monkeypatch.setattr(star, "order_facts", lambda *_: read_snapshot(spark, f"{out}/fact_orders"))
    with pytest.raises(RuntimeError, match="customer_version"):
        star.build_star(spark, sf001, out)
    assert S.read_text(spark, f"{out}/fact_items/_current") == pointer
