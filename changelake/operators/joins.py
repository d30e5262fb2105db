"""Equi-joins that stay balanced when a few keys hold a large share of rows.

Hash partitioning sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the join. ``hot_keys`` finds the
keys with more rows than a task's fair share, at every size of the data, and how
many salts each needs. ``salted_join`` spreads their rows on the large side over
those salts and copies the matching rows of the other side once per salt; all
other keys keep salt 0. Rows without a key match nothing, so they are spread
too. Every left row meets each right row of its key exactly once, so results are
those of the plain join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

SALT = "__changelake_salt"
_KEY, SHARES = "__changelake_key", "__changelake_shares"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of a column as a stored table, and the most tasks' shares that one of them holds.

    By their definition there are fewer of them than tasks, so the table (a key
    and a small number each) can be broadcast.
    """

    table: DataFrame | None = None
    most: int = 1

    def mark(self, df: DataFrame, key: str) -> DataFrame:
        """Add how many tasks' shares a row's key holds; null for keys that are not hot."""
        if self.table is None:
            return df.withColumn(SHARES, F.lit(None).cast("int"))
        return df.join(F.broadcast(self.table), F.col(key) == F.col(_KEY), "left").drop(_KEY)


NOT_HOT = HotKeys()


def hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> HotKeys:
    """Keys of ``df`` with more rows than a task's fair share.

    The fair share is the number of rows over ``tasks`` (default: the session's
    shuffle partitions). Rows are counted per key before the shuffle, so a key
    costs a task one row, however hot it is.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(_KEY)).agg(F.count(F.lit(1)).alias("n"))
    shares = F.col("n") * tasks / counts.agg(F.sum("n")).scalar()
    table = counts.select(_KEY, F.ceil(shares).cast("int").alias(SHARES)).where(F.col(SHARES) > 1).checkpoint()
    most = table.agg(F.max(SHARES)).first()[0]
    return HotKeys(table, most) if most else NOT_HOT


def salt_spread(df: DataFrame, key: str, hot: HotKeys, by: list[str] | None = None) -> DataFrame:
    """Large side: each row gets one of its key's salts, and a row without a key any salt."""
    row = F.xxhash64(*[F.col(c) for c in by or df.columns])
    salt = F.when(F.col(key).isNull(), row % 1_000_000).otherwise(F.pmod(row, F.coalesce(SHARES, F.lit(1))))
    return hot.mark(df, key).withColumn(SALT, salt.cast("int")).drop(SHARES)


def salt_replicate(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Other side: rows of hot keys are copied once per salt."""
    return hot.mark(df, key).withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(SHARES, F.lit(1)) - 1))).drop(SHARES)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """``left.join(right, key, how)`` with the hot keys of ``left`` spread.

    Only joins that preserve or filter the left side are supported (inner,
    left, left_semi, left_anti): the spread side must be the left one. Without
    ``hot`` the join is a plain one.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join supports inner, left, left_semi and left_anti joins")
    if hot is None:
        return left.join(right, key, how)
    l = salt_spread(left, key, hot)
    r = salt_replicate(right, key, hot)
    return l.join(r, [key, SALT], how).drop(SALT)
