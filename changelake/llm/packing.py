"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Capacities are whole numbers up to the sequence length, so the open bins are
described by how many of them have each remaining capacity. The packer walks
the histogram of piece lengths from long to short and asks a segment tree over
capacities for the tightest open bin. The histogram is the only thing that
reaches the Spark driver (at most one row per length); pieces find their place
from their rank among pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import open_table, whole_text

SEQUENCE_LENGTH = 1024
END_ID = 2
SPECIAL = {"<|endoftext|>": 50256}
LONG_BLANK = 1 << 16
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OpenBins:
    """Open bins by remaining capacity, with a segment tree to find the tightest.

    Bins of one capacity are kept as ranges ``(first id, count)``. Leaf ``c`` of
    the tree holds whether any bin has ``c`` left, inner nodes whether any below
    them does; ``tightest`` climbs and descends once.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def _set(self, left: int, value: bool) -> None:
        node = left + self.size
        self.tree[node] = value
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, left: int, first: int, count: int) -> None:
        if left and count:
            self.ranges.setdefault(left, []).append((first, count))
            self._set(left, True)

    def take(self, left: int) -> tuple[int, int]:
        """Remove a range of bins with exactly ``left`` remaining."""
        found = self.ranges[left].pop()
        if not self.ranges[left]:
            self._set(left, False)
        return found

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity that still holds ``length``."""
        node = length + self.size
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Returns rows ``(length, first rank, first bin, pieces per bin, offset in
    bin)`` ordered by length and rank: from that rank on, pieces of that length
    fill consecutive bins. The bins equal those of best-fit decreasing over the
    single pieces, since a bin that took a piece and still fits another of the
    same length is then the tightest one.
    """
    bins, opened, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            left = bins.tightest(length)
            if left is None:
                left, per = capacity, capacity // length
                first, have = opened, -(-rest // per)
                opened += have
            else:
                first, have = bins.take(left)
                per = left // length
            plan.append((length, rank, first, per, capacity - left))
            placed = min(rest, have * per)
            full, over = divmod(placed, per)
            bins.add(left - per * length, first, full)
            bins.add(left - over * length, first + full, 1 if over else 0)
            used = full + (over > 0)
            bins.add(left, first + used, have - used)
            rank, rest = rank + placed, rest - placed
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def load_encoder(folder: str):
    """The 50k byte-level vocabulary in ``folder`` as a function from text to ids."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    coder = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cache
    def patient():
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        # The faster encoder gives up on runs of white space of about a million characters.
        if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            return patient().encode(text, add_special_tokens=False).ids
        if any(s in text for s in SPECIAL):
            return coder.encode(text, allowed_special="all")
        return coder.encode_ordinary(text)

    return encode


_PIECES = pa.schema(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
    ]
)


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` from the end.

    The first piece of a long document takes what is left over. ``part`` and
    ``nth`` number the pieces of a length within a task. With ``keep_ids`` the
    pieces carry their ids.
    """
    id_field = pa.field("doc_id", pa.int64())
    schema = pa.schema([id_field, *_PIECES, *([("ids", pa.list_(pa.int32()))] if keep_ids else [])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = load_encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py()) + [END_ID], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    own = ids[start:end]
                    row = (key, piece, start, len(own), zlib.crc32(own.tobytes()), part, int(seen[len(own)]))
                    rows.append((*row, own.astype(np.int32)) if keep_ids else row)
                    seen[len(own)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(cut, ddl + ", ids array<int>" * keep_ids)


def packed(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """All documents packed into as few sequences of ``capacity`` tokens as best fit finds.

    A null or empty text is one end id; repeated rows are packed each time. One
    row per piece, with ``sequence_id`` and its ``offset`` there. An empty input
    gives no rows.
    """
    pieces = tokenised_pieces(docs, vocabulary, capacity, keep_ids).checkpoint()
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_plan(histogram, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        nth = rank - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)], ["sequence_id", "offset"]
        )

    placed = pieces.join(starts, ["length", "part"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *(["ids"] if keep_ids else [])
    )


def packed_corpus(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The documents table as training sequences of 1024 tokens, one row per piece.

    ``vocabulary`` is the folder of the tokenizer files (default: TOKENIZER_DIR).
    """
    return packed(open_table(spark, root, "documents"), vocabulary or os.environ["TOKENIZER_DIR"])
