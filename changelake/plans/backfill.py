"""Filling columns that the source gained later into rows the warehouse already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import session as S
from ..operators.changes import current_images, earliness, keep_after_images, with_later_fields
from ..operators.compare import row_counts
from ..operators.joins import hot_keys, salted_join
from ..operators.sequence import version_at
from ..sources.lake import read_changes, read_table
from ..sources.snapshots import new_version, publish, read_snapshot
from ..specs import CUSTOMERS, GOLD_NAMES, ORDERS

_LOAD = "__changelake_load"


def loaded_versions(loads: DataFrame, order_changes: DataFrame) -> DataFrame:
    """The order's status and customer behind each load: ``order_id``, ``updated_at``, ``version``.

    That is the newest version not after the load's time; without one, or without a
    time, the order's first version.
    """
    versions = keep_after_images(order_changes, ORDERS).where("event_ts_ms IS NOT NULL").select(
        F.col(ORDERS.after_key).alias("order_id"),
        (F.col("event_ts_ms") * 1000).alias("at"),
        "source_lsn",
        earliness().alias("earliness"),
        F.struct(F.col("after_status").alias("status"), F.col("after_customer_id").alias("customer_id")).alias("version"),
    )
    first = versions.groupBy("order_id").agg(F.min_by("version", F.struct("at", "source_lsn", -F.col("earliness"))).alias("first"))
    then = version_at(loads.withColumn("at", F.unix_micros("updated_at")), versions, "order_id", ("source_lsn", "earliness"))
    return then.join(first, "order_id", "left").select("order_id", "updated_at", F.coalesce("version", "first").alias("version"))


def with_status_and_segment(wide: DataFrame, order_changes: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Rows of the wide table with ``order_status`` as of their load and the customer's current segment.

    An order's rows of one load share both values, which are looked up once for all of them.
    """
    loads = wide.where("order_id IS NOT NULL").select("order_id", "updated_at").distinct()
    found = loaded_versions(loads, order_changes).select("order_id", "updated_at", "version.*")
    segments = current_images(customer_history, with_later_fields(CUSTOMERS, customer_history)).select("customer_id", "segment")
    found = salted_join(found, segments, "customer_id", "left", hot_keys(found.select("customer_id"), "customer_id"))
    # Both columns as one key: null load times are equal inside a struct.
    load = F.struct("order_id", "updated_at").alias(_LOAD)
    rows = wide.select(*GOLD_NAMES, load)
    values = found.select(load, F.col("status").alias("order_status"), F.col("segment").alias("customer_segment"))
    return salted_join(rows, values, _LOAD, "left", hot_keys(rows.select(_LOAD), _LOAD)).drop(_LOAD)


def gold_backfill_columns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The warehouse table replaced by one with order status and customer segment filled in.

    The first run widens the lake's table, which stays; later ones the table stored
    before. Readers keep the old table unless the new one holds the same rows.
    """
    target = f"{out or S.new_run_dir(spark, 'backfill')}/wide_orders"
    old = read_snapshot(spark, target) if S.path_exists(spark, target) else read_table(spark, root, "wide_orders")
    history = read_changes(spark, root, CUSTOMERS).unionByName(read_table(spark, root, "customer_changes_v2"), allowMissingColumns=True)
    version = new_version(target)
    with_status_and_segment(old, read_changes(spark, root, ORDERS), history).write.mode("errorifexists").parquet(version)
    if not row_counts(old, spark.read.parquet(version), "order_id", list(GOLD_NAMES)).where("n_left <> n_right").isEmpty():
        raise RuntimeError("the wider table does not hold the rows of the old one, which stays")
    publish(spark, target, version)
    return read_snapshot(spark, target)
