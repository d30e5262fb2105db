"""What is left of deleted customers, wherever a reader can look."""

import pytest

from changelake import session as S
from changelake.operators.changes import event_key
from changelake.plans import reference_sql
from changelake.plans.erasure import HISTORIES, CustomerStore, customer_erasure, deleted_customers, erase_deleted_customers
from changelake.plans.gold import warehouse_of
from changelake.sources.lake import read_changes
from changelake.sources.snapshots import read_snapshot
from changelake.specs import CUSTOMERS, ORDERS
from tests.oracle import assert_matches


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches(customer_erasure(spark, root), reference_sql("customer_erasure"), root)


def test_no_reader_finds_erased_data_and_a_second_run_writes_nothing(spark, odd):
    out = S.new_run_dir(spark, "erased")
    store, warehouse = CustomerStore(spark, odd, f"{out}/customers"), warehouse_of(spark, odd, f"{out}/warehouse")
    before = store.histories()
    gone = [r[0] for r in deleted_customers(before).collect()]
    orders = read_changes(spark, odd, ORDERS)
    written = erase_deleted_customers(store, orders, warehouse)
    assert gone and {*HISTORIES, CUSTOMERS.snapshot_name} <= {*written} and len(written) == 4

    after = store.histories()
    theirs = event_key(CUSTOMERS).isin(gone)
    same = ["op", "source_lsn", "source_ts_ms", "event_ts_ms", "kafka_ts", CUSTOMERS.after_key, CUSTOMERS.before_key]
    assert before.select(same).exceptAll(after.select(same)).isEmpty() and after.count() == before.count()
    assert before.where(~theirs | event_key(CUSTOMERS).isNull()).exceptAll(after.select(before.columns)).isEmpty()
    names = [c for c in after.columns if c.startswith(("after_", "before_")) and not c.endswith("customer_id")]
    assert after.where(theirs).select(names).dropna("all").isEmpty()
    current = read_snapshot(spark, store.current)
    assert current.where(current.customer_id.isin(gone)).isEmpty() and current.count() > 0
    for folder in (*[f"{store.folder}/{n}" for n in HISTORIES], store.current):
        assert len(S.read_text(spark, f"{folder}/_current").split()) == 1
    assert erase_deleted_customers(store, orders, warehouse) == []
