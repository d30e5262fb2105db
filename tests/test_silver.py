import pytest

from changelake.plans import silver

CASES = {
    "silver_refresh": silver.silver_refresh,
    "silver_refresh_apply_deletes": silver.silver_refresh_apply_deletes,
    "latest_per_key": silver.latest_items,
    "keep_after_images": silver.keep_after_shipping_images,
    "flatten_after": silver.flatten_customer_after,
    "epoch_ms_to_timestamp": silver.payment_event_times,
    "tag_table": silver.tag_payments,
    "silver_overwrite_sink": silver.shipping_snapshot_replaced,
    "silver_scan": silver.refresh_and_scan,
    "silver_validation": silver.silver_validation,
    "bronze_scan": silver.bronze_scan,
}


def test_snapshot_check_stops_on_repeated_keys(spark, sf001):
    from changelake import session as S
    from changelake.sources.snapshots import write_snapshot
    from changelake.specs import ORDERS

    out = S.new_run_dir(spark, "bad-silver")
    snap = silver.snapshot_of(spark, sf001, "orders")
    # A repeated key, made up for the test.
    write_snapshot(spark, snap.unionByName(snap.limit(1)), f"{out}/{ORDERS.snapshot_name}")
    with pytest.raises(RuntimeError, match="orders"):
        silver.require_valid_snapshots(spark, out, (ORDERS,))
