"""Exact inner-product search with ball trees.

Candidates are dealt into shards and each shard builds a ball tree. Queries
travel in blocks; a block visits the tree best node first, by an upper bound of
the inner product with anything in the ball, and drops nodes that cannot beat
its current k-th scores. A first pass over a small part of the candidates gives
every query a k-th score to start from, which all shards share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import bounded_sample, open_table

K = 10
SCALE = 1024
_LEAF = 256


@dataclass
class Ball:
    """A node: its rows ``start:end`` in tree order, and the ball around them."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()


class BallTree:
    """Ball tree over integer vectors, for maximum inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = _LEAF):
        order = np.arange(len(ids))
        self.root = self._build(vectors, order, 0, len(ids), leaf)
        self.ids, self.vectors = ids[order], vectors[order]

    def _build(self, vectors: np.ndarray, order: np.ndarray, start: int, end: int, leaf: int) -> Ball:
        own = vectors[order[start:end]]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        ball = Ball(start, end, centre, float(away.max()))
        if end - start > leaf and ball.radius > 0:
            # Split at the median between two far points, so equal halves hold even for ties.
            one = own[away.argmax()]
            two = own[np.linalg.norm(own - one, axis=1).argmax()]
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own @ (two - one), half)]
            ball.children = (
                self._build(vectors, order, start, start + half, leaf),
                self._build(vectors, order, start + half, end, leaf),
            )
        return ball

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Best ``k`` ids and scores of each query, without its own id; ties go to smaller ids.

        ``floor`` is a score that the query's k-th best is known to reach. Unfilled
        places have id -1. All queries walk the tree together and each leaves it
        where its bound falls below its k-th score.
        """
        norms = np.linalg.norm(queries, axis=1)
        ids = np.full((len(queries), k), -1, np.int64)
        scores = np.full((len(queries), k), -np.inf)
        floor = floor.copy()

        def visit(ball: Ball, active: np.ndarray) -> None:
            bound = queries[active] @ ball.centre + norms[active] * ball.radius
            active = active[bound + 1e-9 * np.abs(bound) + 1e-6 >= floor[active]]  # never lose a tie to rounding
            if not len(active):
                return
            if ball.children:
                by_bound = sorted(ball.children, key=lambda b: -(queries[active] @ b.centre + norms[active] * b.radius).sum())
                for child in by_bound:
                    visit(child, active)
                return
            found = queries[active] @ self.vectors[ball.start : ball.end].T
            names = np.broadcast_to(self.ids[ball.start : ball.end], found.shape)
            found = np.where(names == own[active, None], -np.inf, found)
            found, names = np.hstack([scores[active], found]), np.hstack([ids[active], names])
            best = np.lexsort((names, -found), axis=1)[:, :k]
            scores[active], ids[active] = np.take_along_axis(found, best, 1), np.take_along_axis(names, best, 1)
            floor[active] = np.maximum(floor[active], scores[active, -1])

        visit(self.root, np.arange(len(queries)))
        ids[np.isneginf(scores)] = -1
        return ids, scores


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Each component as a double times ``scale``, rounded down; null for vectors with null or non-finite parts."""
    doubles = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)), doubles)


_HITS = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _search(candidates: DataFrame, queries: DataFrame, shards: int, blocks: int, k: int) -> DataFrame:
    """The best ``k`` of each shard of candidates for each query, a block of queries at a time."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            tree = BallTree(left["vec_id"].to_numpy(), _matrix(left["v"].combine_chunks()))
            own = right["query_id"].to_numpy()
            ids, scores = tree.search(_matrix(right["v"].combine_chunks()), own, right["floor"].to_numpy(), k)
            filled = ids >= 0
            found = [np.repeat(own, filled.sum(1)), ids[filled], scores[filled].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def deal(rows: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
        return rows.select("*", F.size("v").alias("dim"), part.alias(own)).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        )

    keys = ("shard", "block", "dim")
    candidates = candidates.toDF("vec_id", "v")  # both sides may come from one table
    left = deal(candidates, "vec_id", "shard", shards, "block", blocks).groupBy(*keys)
    return left.cogroup(deal(queries, "query_id", "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(find, _HITS)


def exact_top_k(
    vectors: DataFrame, queries: Column, k: int = K, shard_rows: int = 2048, block_rows: int = 4096
) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers; ``queries``
    is a condition that picks the query rows. Ties go to the smaller id. Rows
    without an id or a vector take no part, vectors meet only those of their own
    length, a repeated row counts once, and a query never finds its own id.
    Returns ``query_id, rank, vec_id, score``, with fewer than ``k`` rows for a
    query only if there are no more candidates.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).select("vec_id", "v").distinct().checkpoint()
    asked = vectors.where(queries).groupBy("vec_id").agg(F.min("v").alias("v")).toDF("query_id", "v")
    n, n_asked = vectors.count(), asked.count()
    shards, blocks = -(-n // shard_rows) or 1, -(-n_asked // block_rows) or 1

    first = _search(bounded_sample(vectors, shard_rows, "vec_id"), asked.withColumn("floor", F.lit(float("-inf"))), 1, blocks, k)
    floors = first.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    shared = asked.join(floors.select("query_id", "floor"), "query_id", "left").fillna(float("-inf"), "floor")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _search(vectors, shared, shards, blocks, k)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = open_table(spark, root, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("v"))
    return exact_top_k(rows, F.col("vec_id") % 100 == 0)
