"""Similarity join of documents on word n-grams, with MinHash banding.

Documents with the same n-gram set collapse into one set first, so copies cost
nothing further. Bands of MinHash values propose which sets to compare; the
numbers of bands and rows follow from the recall asked for. Sets that share
band values are dealt into small blocks, and a task compares two blocks on their
full n-gram sets. It returns a count of links and one root per set, never the
pairs, so a group of thousands of near copies stays cheap to write down.

Counting links takes a look at every pair that could be one. Where only the classes
matter, as in ``one_of_each_class``, members are first compared with a representative
of their group, and after that only with sets they are not connected to yet. The work
then grows with the size of a group, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text
from .shingles import WIDTH, mixed, shingle_set

SIMILARITY = 0.8
RECALL = 0.9999
BLOCK = 256
_COLUMNS = 4096


def banding(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows: the most selective rows for which few enough hashes reach the recall."""
    best = None
    for rows in range(1, hashes + 1):
        share = similarity**rows
        bands = math.ceil(math.log1p(-recall) / math.log1p(-share)) if share < 1 else 1
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{hashes} hashes cannot reach a recall of {recall}")
    return best


def band_values(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per band of the MinHash signature of a set."""
    random = np.random.default_rng(97)
    factors = random.integers(0, 1 << 62, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _COLUMNS):
        np.minimum(least, np.multiply.outer(factors, shingles[start : start + _COLUMNS]).min(1), out=least)
    return mixed((mixed(least).reshape(bands, rows) * factors[:rows]).sum(1, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``set_id`` (null without words) and band values of every document."""

    @F.arrow_udf("struct<set_id:bigint,bands:array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, values = [], []
            for text in batch.cast(pa.binary()):
                s = shingle_set(text.as_py(), width)
                ids.append(int(mixed(s + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
                values.append(band_values(s, bands, rows) if len(s) else [])
            yield pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.list_(pa.int64()))], ["set_id", "bands"])

    text = whole_text()
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), sign(text).alias("s")).select("doc_id", "row", "s.*")


def _grouped(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share a band value: a row for each such value, and the block that each set is dealt into."""
    values = sets.select("set_id", F.posexplode("bands").alias("band", "value"))
    shared = values.groupBy("band", "value").agg(F.min("set_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    members = values.join(shared.drop("n"), ["band", "value"]).checkpoint()
    # Sets with a common leader are mostly alike; a large group is cut by a hash.
    leaders = members.groupBy("set_id").agg(F.min("lead").alias("lead"))
    cuts = leaders.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("cuts"))
    return members, leaders.join(cuts, "lead").select("set_id", "lead", F.xxhash64("lead", part).alias("block")).checkpoint()


def _blocks(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of sets that share a band value, and all pairs of blocks to compare."""
    members, blocks = _grouped(sets)
    blocks = blocks.drop("lead")
    meet = members.join(blocks, "set_id").groupBy("band", "value").agg(F.sort_array(F.collect_set("block")).alias("b"))
    later = F.transform("b", lambda x, i: F.transform(F.slice("b", i + 1, F.size("b")), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    pairs = meet.select(F.explode(F.flatten(later)).alias("p")).select("p.*").distinct()
    return blocks, pairs.withColumn("pair", F.xxhash64("a", "b"))


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of a list have at least that Jaccard similarity, as a boolean matrix without the diagonal."""
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    owner, column = owner[seen[column] > 1], column[seen[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def _roots(alike: np.ndarray) -> np.ndarray:
    """The least index that each row is connected to."""
    root = np.arange(len(alike))
    while True:
        new = np.minimum(root, np.where(alike, root, len(root)).min(1, initial=len(root)))
        if (new == root).all():
            return root
        root = new[new]


def _compared(sets: DataFrame, similarity: float) -> DataFrame:
    """Links and a root for each set of a pair of blocks; ``sets``: pair, a, b, block, set_id, copies, shingles."""

    def compare(table: pa.Table) -> pa.Table:
        # A repeated row of the representative text gives its set again.
        ids, at = np.unique(table["set_id"].to_numpy(), return_index=True)
        rows = table.select(["a", "b", "block", "copies"]).take(pa.array(at))
        shingles = table["shingles"].take(pa.array(at))
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        alike = similar_pairs([np.frombuffer(s.as_py(), np.uint64) for s in shingles], similarity)
        if rows["a"][0] != rows["b"][0]:
            alike &= block[:, None] != block  # pairs within a block are counted where it meets itself
        linked = alike.any(1)
        return pa.table({"set_id": ids[linked], "root": ids[_roots(alike)][linked], "links": (alike @ copies)[linked]})

    return sets.groupBy("pair").applyInArrow(compare, "set_id bigint, root bigint, links bigint")


def connected(edges: DataFrame) -> DataFrame:
    """The least node of each node's component; ``edges`` has ``u`` and ``v``, the result ``node`` and ``root``."""
    both = edges.where("u <> v").unionAll(edges.where("u <> v").select("v", "u")).distinct().checkpoint()
    roots = both.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("node"), F.least("u", "v").alias("root"))
    while True:
        near = both.join(roots.toDF("v", "root"), "v").groupBy("u").agg(F.min("root").alias("near")).toDF("node", "near")
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        # Follow the root to its own root, which halves long chains.
        jump = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = nearer.join(jump, "root", "left").select("node", "old", F.coalesce("next", "root").alias("root")).checkpoint()
        if roots.where("old <> root").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")


def _with_shingles(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``wanted`` with the n-gram set of the text that its ``row`` names, in place of ``row``."""

    @F.arrow_udf("binary")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.cast(pa.binary())], pa.binary())

    texts = docs.select(F.xxhash64("doc_id", whole_text()).alias("row"), whole_text().alias("text"))
    return wanted.join(texts, "row").select(*[c for c in wanted.columns if c != "row"], shingles("text").alias("shingles"))


def _distinct_sets(signed: DataFrame) -> DataFrame:
    """One row for each n-gram set, whatever the number of documents that have it."""
    return signed.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first"),
        F.min_by("bands", "row").alias("bands"),
        F.min("row").alias("row"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("keep"),
    )


def _classes(docs: DataFrame, similarity: float, width: int, recall: float) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of each document."""
    signed = _signatures(docs, width, *banding(similarity, recall)).checkpoint()
    sets = _distinct_sets(signed).drop("keep").checkpoint()
    blocks, pairs = _blocks(sets)
    full = _with_shingles(sets.select("set_id", "copies", "row").join(blocks, "set_id"), docs, width)
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    links = _compared(full.join(sides, "block"), similarity).checkpoint()

    roots = connected(links.select(F.col("set_id").alias("u"), F.col("root").alias("v"))).withColumnRenamed("node", "set_id")
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    merged = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    classes = merged.groupBy("root").agg(F.min("first").alias("class_id"))
    per_set = merged.join(classes, "root").join(counted, "set_id", "left").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "set_id").join(per_set, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _unconnected(members: DataFrame, blocks: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share a band value with a set of another component, and the pairs of blocks still to compare.

    A component of more than a block has blocks of its own, which are never compared with
    each other. All other sets stay in their first block, whose inside has been compared.
    """
    placed = blocks.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    large = placed.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("cuts")).where("cuts > 1")
    placed = placed.join(large, "root", "left")
    cut = F.xxhash64("root", F.pmod(F.xxhash64("set_id"), F.col("cuts")))
    placed = placed.select(
        "set_id", "root", F.coalesce(F.when(F.col("cuts").isNotNull(), cut), "block").alias("block"),
        F.when(F.col("cuts").isNotNull(), F.col("root")).otherwise(F.col("block")).alias("owner"),
    )
    inside = members.drop("lead").join(placed, "set_id")
    open_values = inside.groupBy("band", "value").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
    met = inside.join(open_values.select("band", "value"), ["band", "value"]).checkpoint()
    owners = met.groupBy("band", "value", "owner").agg(F.collect_set("block").alias("blocks"))
    others = owners.toDF("band", "value", "other", "others")
    pairs = owners.join(others, ["band", "value"]).where("owner < other").select(F.explode("blocks").alias("a"), "others")
    pairs = pairs.select("a", F.explode("others").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return met.select("set_id", "block").distinct(), pairs.withColumn("pair", F.xxhash64("a", "b"))


def _components(docs: DataFrame, sets: DataFrame, similarity: float, width: int) -> DataFrame:
    """The least set that each linked one is connected to, as ``node`` and ``root``."""
    members, blocks = _grouped(sets)
    # Stored once for both comparisons, so the texts are shuffled once.
    full = _with_shingles(sets.select("set_id", "copies", "row").join(blocks.select("set_id"), "set_id"), docs, width).checkpoint()
    edges = lambda links: links.select(F.col("set_id").alias("u"), F.col("root").alias("v"))
    # The leader sits in every block of its group and ties together those that resemble it.
    seats = blocks.select("set_id", "block").unionByName(blocks.select(F.col("lead").alias("set_id"), "block")).distinct()
    own = [F.col("block").alias(c) for c in ("pair", "a", "b")]
    near = edges(_compared(full.join(seats, "set_id").select("*", *own), similarity)).checkpoint()
    roots = connected(near)
    left, pairs = _unconnected(members, blocks, roots)
    sides = pairs.select("*", F.explode(F.array("a", "b")).alias("block")).checkpoint()
    if sides.isEmpty():
        return roots
    left = left.join(sides.select("block").distinct(), "block", "left_semi")
    far = _compared(full.join(left, "set_id").join(sides, "block"), similarity)
    return connected(roots.toDF("u", "v").unionByName(edges(far)))


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH, recall: float = RECALL
) -> DataFrame:
    """The class of each document and its number of links.

    Two documents are linked if their sets of ``width``-word runs have at least
    that Jaccard similarity; classes are what links connect. ``class_id`` is the
    least ``doc_id`` in the class, ``n_links`` counts the other documents linked
    to this one, copies included. A text of fewer words is one run; texts without
    words, null ones included, are each a class of their own. Repeated rows count
    as copies.
    """
    return _classes(docs, similarity, width, recall)


def one_of_each_class(
    docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH, recall: float = RECALL
) -> DataFrame:
    """``docs`` with one document of each class, the one with the least ``doc_id``; all columns kept.

    Texts without words all stay, and a row repeated with the same id and text stays once.
    """
    signed = _signatures(docs, width, *banding(similarity, recall)).checkpoint()
    sets = _distinct_sets(signed).checkpoint()
    roots = _components(docs, sets, similarity, width).withColumnRenamed("node", "set_id")
    root = F.coalesce("root", "set_id").alias("root")
    chosen = sets.join(roots, "set_id", "left").groupBy(root).agg(F.min("keep").alias("keep")).select("keep.row")
    stay = chosen.unionAll(signed.where("set_id is null").select("row")).distinct().withColumnRenamed("row", "__row")
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", whole_text()))
    return keyed.join(stay, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents over five-word runs with a similarity of at least 0.8."""
    return near_duplicate_classes(open_table(spark, root, "documents"))
