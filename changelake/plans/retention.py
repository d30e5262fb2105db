"""Thinning out old change history without changing what is built from it.

Every silver run reads the whole history, though of a key's old changes only the
newest image and the newest event can still decide anything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .. import session as S
from ..operators.changes import current_images, event_key, keep_after_images, latest_per_key
from ..operators.compare import row_counts
from ..sources.lake import read_changes
from ..sources.snapshots import new_version, publish, read_snapshot
from ..specs import ALL_TABLES, TableSpec

_KEY = "__changelake_key"


def thinned(changes: DataFrame, s: TableSpec, old: Column) -> DataFrame:
    """All rows that are not ``old``, and of each key's old ones the newest image and the newest event.

    Old rows without a key go, and so do repeats.
    """
    keyed = changes.where(old).withColumn(_KEY, event_key(s)).where(F.col(_KEY).isNotNull())
    image = latest_per_key(keep_after_images(keyed, s), _KEY)
    event = latest_per_key(keyed, _KEY)
    # The newest event is kept for its own sake only where it is not the newest image.
    return changes.where(~old).unionByName(image.drop(_KEY)).unionByName(event.where(F.col(s.after_key).isNull()).drop(_KEY))


def same_snapshots(before: DataFrame, after: DataFrame, s: TableSpec) -> bool:
    """Whether both histories give the same current rows, with deletes ignored and applied."""
    for deletes in ("ignore", "apply"):
        old, new = (current_images(df, s, deletes=deletes) for df in (before, after))
        if not row_counts(old, new, s.key, old.columns).where("n_left <> n_right").isEmpty():
            return False
    return True


def thin_history(spark: SparkSession, root: str, out: str, cutoff: str, tables: tuple[TableSpec, ...] = ALL_TABLES) -> dict[str, DataFrame]:
    """Replace each table's history under ``out`` by one thinned out before ``cutoff`` (UTC).

    The first run reads the lake's tables, which stay, and later ones the histories
    stored before. A history that would change a snapshot is never published: the run
    stops, and readers keep the old one.
    """
    old = F.col("kafka_ts") < F.lit(cutoff).cast("timestamp")

    def one(s: TableSpec) -> DataFrame:
        target = f"{out}/{s.change_table}"
        before = read_snapshot(spark, target) if S.path_exists(spark, target) else read_changes(spark, root, s)
        version = new_version(target)
        thinned(before, s, old).write.mode("errorifexists").parquet(version)
        if not same_snapshots(before, spark.read.parquet(version), s):
            raise RuntimeError(f"the thinned history of {s.name} changes its snapshot; the old one stays")
        publish(spark, target, version)
        return read_snapshot(spark, target)

    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip((s.name for s in tables), pool.map(one, tables)))


def bronze_retention(spark: SparkSession, root: str, cutoff: str = "2025-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """What is left of the five change histories once those before ``cutoff`` are thinned out."""
    kept = thin_history(spark, root, out or S.new_run_dir(spark, "retention"), cutoff)
    columns = ["table", "key", "op", F.col("source_lsn").alias("lsn"), "event_ts_ms", "kafka_ts"]
    return reduce(DataFrame.unionByName, [kept[s.name].withColumn("key", event_key(s)).select(*columns) for s in ALL_TABLES])
