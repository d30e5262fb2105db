"""Silver: the current row of every key, rebuilt from the change history.

``silver_refresh`` is the daily job: per table it reads the whole bronze
history, keeps after images, ranks each key's versions newest first
(``event_ts_ms`` with nulls lowest, then ``source_lsn``) and writes the
winners to ``<table>_current``, a new version each time (see
:mod:`changelake.sources.snapshots`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from .. import session as S
from ..functions.time import epoch_ms_to_timestamp
from ..operators.changes import current_images, flatten_after, keep_after_images, tag_table, with_later_fields
from ..sources.lake import Lake, read_changes, read_history
from ..sources.snapshots import new_version, publish, read_snapshot, write_snapshot
from ..specs import ALL_TABLES, BY_NAME, CUSTOMERS, ITEMS, ORDERS, PAYMENTS, SHIPPINGS, TableSpec
from .bronze import ingest_tables


def read_current(
    spark: SparkSession,
    root: str,
    deletes: str = "ignore",
    before_ms: int | None = None,
    tables: tuple[TableSpec, ...] = ALL_TABLES,
) -> dict[str, DataFrame]:
    """Current images of the given tables, keyed by table name."""
    return {
        s.name: current_images(read_changes(spark, root, s), s, deletes=deletes, before_ms=before_ms)
        for s in tables
    }


def snapshot(changes: DataFrame, s: TableSpec) -> DataFrame:
    """The silver snapshot of one table: latest after image per key.

    Columns: the row fields, ``event_ts_ms`` and ``updated_at`` (the event
    time as an exact millisecond timestamp). A source column named
    ``updated_at`` is replaced by it.
    """
    if "event_ts_ms" in s.field_names:
        raise ValueError(f"{s.name}: a row field named event_ts_ms clashes with the version column")
    return current_images(changes, s, deletes="ignore")


def read_silver(spark: SparkSession, folder: str, tables: tuple[TableSpec, ...] = ALL_TABLES) -> dict[str, DataFrame]:
    """The stored snapshots under ``folder``, keyed by table name."""
    return {s.name: read_snapshot(spark, f"{folder}/{s.snapshot_name}") for s in tables}


def has_after_images(changes: DataFrame, s: TableSpec) -> bool:
    """Whether a rebuild has anything to write; stops at the first such row."""
    return not keep_after_images(changes, s).isEmpty()


_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def refresh_tables(
    spark: SparkSession,
    root: str,
    out: str,
    tables: tuple[TableSpec, ...] = ALL_TABLES,
    strict: bool = False,
    reader=None,
    parallel: int = 5,
) -> DataFrame:
    """Rebuild every table's snapshot under ``out``; one status row per table.

    A table whose history cannot be read, has no after image or lacks its
    key column is skipped with a reason and its old snapshot kept (with
    ``strict=True`` it fails the run). An error while writing fails the run.
    ``reader`` maps a table spec to its history (default: the lake's table).
    Row fields that a history has beyond the table's known ones are kept.

    Each snapshot is one job: rows are written as a new version while an
    observed metric counts them; an empty result is discarded (the old
    snapshot stays) and a non-empty one is published. The tables are
    independent, so their jobs are submitted concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(s: TableSpec):
        try:
            changes = reader(s) if reader is not None else read_changes(spark, root, s)
            columns = changes.columns
        except Exception as e:  # the folder is missing or unreadable
            if strict:
                raise
            return (s.name, "skipped", 0, f"unreadable: {type(e).__name__}")
        if s.after_key not in columns:
            if strict:
                raise ValueError(f"{s.name}: key column {s.after_key} missing")
            return (s.name, "skipped", 0, f"missing key column {s.after_key}")
        target = f"{out}/{s.snapshot_name}"
        version = new_version(target)
        seen = Observation(f"snapshot-{s.name}-{uuid.uuid4().hex[:6]}")
        snapshot(changes, with_later_fields(s, changes)).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version)
        rows = seen.get["rows"]
        if not rows:
            S.delete_own_path(spark, version)
            if strict:
                raise ValueError(f"{s.name}: no after images")
            return (s.name, "skipped", 0, "no after images")
        publish(spark, target, version)
        return (s.name, "written", rows, None)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        status = list(pool.map(one, tables))
    return spark.createDataFrame(status, _STATUS_SCHEMA)


def silver_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily silver job over all five tables: table, status, rows."""
    out = out or S.new_run_dir(spark, "silver")
    return refresh_tables(spark, root, out).select("table", "status", "rows")


def customers_across_schemas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The customers snapshot from a history whose later files have a column that earlier ones lack.

    The records still on the topic are ingested into the customers' bronze
    folder first. The snapshot keeps the new column; a newer image without a
    value replaces an older one with one.
    """
    out = out or S.new_run_dir(spark, "silver-schemas")
    lake, ingested = Lake(root), ingest_tables(spark, root, out, (CUSTOMERS.name,), resolve_by="header")[CUSTOMERS.name]

    def history(s: TableSpec) -> DataFrame:
        stored = read_history(spark, lake.changes_path(s), lake.path(f"{s.change_table}_v2"))
        return stored.unionByName(ingested.rows(spark), allowMissingColumns=True)

    refresh_tables(spark, root, out, (CUSTOMERS,), strict=True, reader=history)
    rows = read_snapshot(spark, f"{out}/{CUSTOMERS.snapshot_name}")
    return rows.select(*[c for c in rows.columns if c not in _VERSION], *_VERSION)


_VERSION = ("event_ts_ms", "updated_at")


def silver_refresh_apply_deletes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders snapshot where keys whose newest event is a delete have no row."""
    out = out or S.new_run_dir(spark, "silver-deletes")
    snap = current_images(read_changes(spark, root, ORDERS), ORDERS, deletes="apply")
    write_snapshot(spark, snap, f"{out}/{ORDERS.snapshot_name}")
    return read_snapshot(spark, f"{out}/{ORDERS.snapshot_name}")


def latest_items(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines: one row per item id, newest after image."""
    return snapshot(read_changes(spark, root, ITEMS), ITEMS)


def keep_after_shipping_images(spark: SparkSession, root: str) -> DataFrame:
    """Shipment events that carry an after image, op not consulted."""
    df = keep_after_images(read_changes(spark, root, SHIPPINGS), SHIPPINGS)
    return df.select(
        "op",
        "event_ts_ms",
        F.col("source_lsn").alias("lsn"),
        F.col("after_shipping_id").alias("shipping_id"),
        F.col("after_shipping_method").alias("shipping_method"),
    )


def flatten_customer_after(spark: SparkSession, root: str) -> DataFrame:
    """Customer after images as top-level columns with their event time."""
    return flatten_after(keep_after_images(read_changes(spark, root, CUSTOMERS), CUSTOMERS), CUSTOMERS)


def payment_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payment event's time as an exact timestamp."""
    df = read_changes(spark, root, PAYMENTS).select(F.col("source_lsn").alias("lsn"), "event_ts_ms")
    return df.dropDuplicates(["lsn"]).select("lsn", "event_ts_ms", epoch_ms_to_timestamp("event_ts_ms").alias("updated_at"))


def tag_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment change rows tagged with their table name."""
    df = read_changes(spark, root, PAYMENTS).drop("table")
    return tag_table(df, PAYMENTS.name).select("op", "event_ts_ms", "kafka_ts", F.col("source_lsn").alias("lsn"), "table")


def silver_empty_guard(spark: SparkSession, inputs: dict[str, DataFrame]) -> DataFrame:
    """Per named input, whether a rebuild would write (has an after image)."""
    rows = []
    for name, (df, s) in inputs.items():
        rows.append((name, has_after_images(df, s)))
    return spark.createDataFrame(rows, "table string, has_after boolean")


def shipping_snapshot_replaced(spark: SparkSession, root: str, split: str = "2025-03-01 00:00:00", out: str | None = None) -> DataFrame:
    """Write an early shipments snapshot, then replace it with the full one.

    Reading the target back shows only the second snapshot.
    """
    out = out or S.new_run_dir(spark, "silver-overwrite")
    target = f"{out}/{SHIPPINGS.snapshot_name}"
    changes = read_changes(spark, root, SHIPPINGS)
    early = changes.filter(F.col("kafka_ts") < F.lit(split).cast("timestamp"))
    write_snapshot(spark, snapshot(early, SHIPPINGS), target)
    write_snapshot(spark, snapshot(changes, SHIPPINGS), target)
    return read_snapshot(spark, target).select("shipping_id", "order_id", "shipping_method", "event_ts_ms")


def silver_scan(spark: SparkSession, snapshots_root: str) -> DataFrame:
    """Read the five snapshots back; a missing one fails the job."""
    parts = []
    for s in ALL_TABLES:
        df = read_snapshot(spark, f"{snapshots_root}/{s.snapshot_name}")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(s.key).alias("keys"),
                F.max("updated_at").alias("max_updated_at"),
            ).select(F.lit(s.name).alias("table"), "rows", "keys", "max_updated_at")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fresh_silver(spark: SparkSession, root: str) -> str:
    """Rebuild all five snapshots in a folder of this run, and return it."""
    out = S.new_run_dir(spark, "silver")
    refresh_tables(spark, root, out, strict=True)
    return out


def refresh_and_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver, then read the five snapshots back."""
    return silver_scan(spark, fresh_silver(spark, root))


def silver_validation(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Check each stored snapshot: one row per key, no null keys, as many keys as its history.

    Without ``silver`` the snapshots are rebuilt first.
    """
    stored = read_silver(spark, silver or fresh_silver(spark, root))
    rows = []
    for s in ALL_TABLES:
        changes = read_changes(spark, root, s)
        stats = stored[s.name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(s.key).alias("distinct_keys"),
            F.count_if(F.col(s.key).isNull()).alias("null_keys"),
            F.count_if(F.col("event_ts_ms").isNull()).alias("null_updated_at"),
        ).collect()[0]
        hist = keep_after_images(changes, s).agg(F.countDistinct(s.after_key).alias("n")).collect()[0]["n"]
        passed = stats["rows"] == stats["distinct_keys"] == hist and stats["null_keys"] == 0
        rows.append((s.name, stats["rows"], stats["distinct_keys"], stats["null_keys"], hist, stats["null_updated_at"], passed))
    return spark.createDataFrame(
        rows,
        "table string, rows bigint, distinct_keys bigint, null_keys bigint, history_keys bigint, "
        "null_updated_at bigint, passed boolean",
    )


def require_valid_snapshots(spark: SparkSession, snapshots_root: str, tables: tuple[TableSpec, ...] = ALL_TABLES) -> None:
    """Raise if a written snapshot has a null or repeated key, so the gold
    load that follows does not run on it. One aggregate per snapshot."""
    failed = []
    for s in tables:
        df = read_snapshot(spark, f"{snapshots_root}/{s.snapshot_name}")
        r = df.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(s.key).alias("keys"), F.count_if(F.col(s.key).isNull()).alias("nulls")
        ).collect()[0]
        if r["rows"] != r["keys"] or r["nulls"]:
            failed.append(s.name)
    if failed:
        raise RuntimeError(f"silver validation failed for {', '.join(failed)}; gold not loaded")


def bronze_scan(spark: SparkSession, root: str, tables: tuple[str, ...] = ("orders", "items", "refunds")) -> DataFrame:
    """Read each named table's bronze history, or report it skipped."""
    lake = Lake(root)
    rows = []
    for name in tables:
        try:
            df = spark.read.parquet(lake.changes_path(name))
            stats = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("op").alias("ops")).collect()[0]
            rows.append((name, "read", stats["rows"], stats["ops"]))
        except Exception:
            rows.append((name, "skipped", None, None))
    return spark.createDataFrame(rows, "table string, status string, rows bigint, ops bigint")


def snapshot_of(spark: SparkSession, root: str, table: str) -> DataFrame:
    s = BY_NAME[table]
    return snapshot(read_changes(spark, root, s), s)
