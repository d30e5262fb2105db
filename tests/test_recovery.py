"""What readers and later runs find after replacements, compaction and retraction. All rows are made up."""

import pytest

from changelake import session as S
from changelake.plans import gold, silver
from changelake.sources.snapshots import new_version, read_snapshot, write_snapshot
from changelake.specs import ORDERS
from changelake.streaming.bronze import await_all
from changelake.streaming.compaction import CompactedSink


def test_a_reader_always_finds_a_whole_snapshot(spark):
    target = S.new_run_dir(spark, "snapshot")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, target)
    write_snapshot(spark, spark.range(3), target)
    begun = read_snapshot(spark, target)
    spark.range(9).write.parquet(new_version(target))  # a run that dies before it publishes
    assert read_snapshot(spark, target).count() == 3
    write_snapshot(spark, read_snapshot(spark, target).where("id > 0"), target)
    assert (begun.count(), read_snapshot(spark, target).count()) == (3, 2)
    S.write_text(spark, f"{target}/_current", "")
    with pytest.raises(ValueError, match="empty"):
        read_snapshot(spark, target)


def test_rows_are_found_once_while_a_compacted_stream_goes_on(spark):
    run = S.new_run_dir(spark, "compacted")
    table = CompactedSink(spark, f"{run}/rows")
    for start, stopped in ((0, False), (100, False), (200, True), (300, False)):
        spark.range(start, start + 100).write.mode("append").parquet(f"{run}/landing")
        await_all([table.start(spark.readStream.schema("id long").parquet(f"{run}/landing"), f"{run}/_checkpoint")])
        assert sorted(r["id"] for r in table.read().collect()) == list(range(start + 100))
        table.compact(stopped)
        assert sorted(r["id"] for r in table.read().collect()) == list(range(start + 100))
    assert read_snapshot(spark, table.compacted).count() == 300  # the newest generation may still grow


def test_gold_reads_snapshots_alone_and_stops_at_a_damaged_one(spark, sf001):
    folder = silver.fresh_silver(spark, sf001)
    wh = gold.warehouse_of(spark, sf001)
    files = gold.incremental_load(spark, folder, _Seen(wh)).inputFiles()
    assert files and not any("_changes" in f for f in files)
    orders = read_snapshot(spark, f"{folder}/{ORDERS.snapshot_name}")
    write_snapshot(spark, orders.unionByName(orders.limit(1)), f"{folder}/{ORDERS.snapshot_name}")
    assert [r["table"] for r in silver.silver_validation(spark, sf001, folder).where("not passed").collect()] == ["orders"]
    with pytest.raises(RuntimeError, match="orders"):
        gold.incremental_load(spark, folder, wh)


class _Seen:
    """A warehouse that takes no rows, so that the load returns the frame it would write."""

    def __init__(self, warehouse):
        self.mark = warehouse.mark

    def append(self, rows, load_id=None):
        return None
