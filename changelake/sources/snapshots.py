"""Tables that are replaced as a whole.

A snapshot folder holds one folder per version and a small pointer that names
the newest complete one. The pointer moves last, so a reader always finds a
whole snapshot, also while the next one is written or after a crash. Nothing is
renamed, which object stores would do by copying.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import session as S

_POINTER = "_current"


def new_version(target: str) -> str:
    """A folder for the next version of ``target``; readers do not see it until it is published."""
    return S.mark_created(f"{target}/version-{uuid.uuid4().hex[:12]}")


def _versions(spark: SparkSession, target: str) -> list[str]:
    """The current version and the one before it; empty if there is no snapshot yet."""
    text = S.read_text(spark, f"{target}/{_POINTER}")
    if text is None:
        return []
    if not text.strip():
        raise ValueError(f"the pointer of {target} is empty")
    return text.split()


def publish(spark: SparkSession, target: str, version: str, keep_last: bool = True) -> None:
    """Make ``version`` the snapshot that readers find.

    The version before it stays for readers that have begun, unless it must not be
    read any more (``keep_last=False``). Versions that go are deleted if this run
    wrote them.
    """
    old = _versions(spark, target)
    kept = old[:1] if keep_last else []
    S.write_text(spark, f"{target}/{_POINTER}", "\n".join([version.rsplit("/", 1)[1], *kept]))
    for name in old[len(kept) :]:
        S.delete_own_path(spark, f"{target}/{name}")


def write_snapshot(spark: SparkSession, df: DataFrame, target: str, keep_last: bool = True) -> None:
    """Replace the snapshot ``target`` with ``df``, which may read the old one."""
    version = new_version(target)
    df.write.mode("errorifexists").parquet(version)
    publish(spark, target, version, keep_last)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version; a missing snapshot is an error."""
    versions = _versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no snapshot in {target}")
    return spark.read.parquet(f"{target}/{versions[0]}")
