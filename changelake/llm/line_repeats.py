"""Removes lines that many documents share, such as menus, notices and footers.

Documents are dealt into blocks. A block sends each shard of the index one
packed row with the digests of its distinct lines, how many of its documents
hold each, and the newest of them. The shard adds these up and indexes the lines
found in enough documents by a minimal perfect hash: a few bits for each line,
which give it a place in plain arrays of fingerprints, counts and newest
documents. The block's digests probe these arrays, and only the hits travel back,
so lines are never joined as rows, and one that all documents share costs a shard
one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
BLOCK_BYTES = 8 << 20
_SPACE = b" \t\n\v\f\r"
_NONE = np.iinfo(np.int64).min  # stands for a document without an id, below all others
_ENTRY = np.dtype([("key", "u8"), ("mark", "u8"), ("n", "u4"), ("newest", "i8")])


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit numbers.

    Each number falls on a bit of a level. Those alone on their bit are placed by
    it, the others go on to the next level, which is as much smaller. The rank of a
    number's bit among all set bits is its place.
    """

    _LOAD = 2  # bits for each number of a level

    def __init__(self, keys: np.ndarray):
        self.sizes, words, level = [], [], 0
        while len(keys):
            size = -(-len(keys) * self._LOAD // 64) * 64
            at = self._bit(keys, level, size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            keys, level = keys[~alone[at]], level + 1
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)).astype(np.int64) % size

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each number that was given, from 0; others get any place or -1."""
        out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = self._bit(keys[left], level, size)
            word, shift = base + bit // 64, (bit % 64).astype(np.uint64)
            here = self.words[word] >> shift & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << shift) - np.uint64(1))
            out[left[here]] = (self.before[word] + np.bitwise_count(below))[here]
            left, base = left[~here], base + size // 64
        return out


class LineIndex:
    """Lines of a shard in plain arrays, at the places of their perfect hash."""

    def __init__(self, lines: np.ndarray):
        self.hash = PerfectHash(lines["key"])
        place = self.hash.places(lines["key"])
        self.marks, self.counts, self.newest = (np.zeros(len(lines), _ENTRY[f]) for f in ("mark", "n", "newest"))
        self.marks[place], self.counts[place], self.newest[place] = lines["mark"], lines["n"], lines["newest"]

    def probe(self, lines: np.ndarray) -> np.ndarray:
        """Those of the given lines that are indexed, with their totals."""
        place = self.hash.places(lines["key"])
        known = place >= 0
        known[known] = self.marks[place[known]] == lines["mark"][known]
        found, place = lines[known], place[known]
        found["n"], found["newest"] = self.counts[place], self.newest[place]
        return found


def merged(lines: np.ndarray) -> np.ndarray:
    """Entries of the same line as one, with the sum of their counts and the newest document."""
    lines = lines[np.lexsort((lines["newest"], lines["mark"], lines["key"]))]
    if not len(lines):
        return lines
    new = np.flatnonzero(np.append(True, (lines["key"][1:] != lines["key"][:-1]) | (lines["mark"][1:] != lines["mark"][:-1])))
    out = lines[np.append(new[1:], len(lines)) - 1]
    out["n"] = np.add.reduceat(lines["n"], new)
    return out


def line_digest(line: bytes, least_chars: int = LEAST_CHARS) -> bytes | None:
    """16 bytes for a line without its outer white space and in lower case (A-Z only); None if it is too short."""
    line = line.strip(_SPACE).lower()
    if len(line) < least_chars or len(line) < 4 * least_chars and len(line.decode(errors="replace")) < least_chars:
        return None
    return blake2b(line, digest_size=16).digest()


def _documents(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    for key, text in zip(table["doc_id"], table["text"].cast(pa.large_binary())):
        yield _NONE if (key := key.as_py()) is None else key, text.as_py().split(b"\n")


def _packed(lines: np.ndarray) -> bytes:
    return pa.compress(lines.tobytes(), "zstd", asbytes=True)


def _unpacked(rows: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    data = (pa.decompress(r.as_py(), n.as_py() * _ENTRY.itemsize, "zstd", asbytes=True) for r, n in zip(rows, sizes))
    return [np.frombuffer(d, _ENTRY) for d in data]


def without_shared_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each document without the lines that ``least_documents`` or more documents hold.

    Lines are compared without outer white space and in lower case (A-Z only);
    those of fewer than ``least_chars`` characters always stay. The document with
    the largest ``doc_id``, a whole number, keeps its lines. Returns ``doc_id``,
    ``kept`` (the other lines, as they were), ``n_lines`` and ``n_dropped``. Null
    and empty texts are one empty line. Each row counts as a document, so repeated
    rows share their lines and keep them alike; a null id is below all others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // block_bytes + 1
    # Rows without an id are dealt by their text.
    block = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)).alias("block")
    texts = texts.select("doc_id", "text", block)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        ids, digests = [], []
        for doc, lines in _documents(table):
            held = {d for line in set(lines) if (d := line_digest(line, least_chars))}
            digests += held
            ids += [doc] * len(held)
        lines = np.zeros(len(ids), _ENTRY)
        lines["key"], lines["mark"] = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
        lines["n"], lines["newest"] = 1, ids
        lines = merged(lines)
        # Sorted by key, so that equal ranges of keys are the shards.
        shard = (lines["key"] >> np.uint64(32)).astype(np.int64) * blocks >> 32
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=blocks))
        parts = [lines[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        columns = [[key[0].as_py()] * len(parts), shard[cuts[:-1]], [len(p) for p in parts], list(map(_packed, parts))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["block", "shard", "n", "lines"])

    def answer(table: pa.Table) -> pa.Table:
        asked = _unpacked(table["lines"], table["n"])
        total = merged(np.concatenate(asked))
        index = LineIndex(total[total["n"] >= least_documents])
        hits = [index.probe(lines) for lines in asked]
        return pa.table({"block": table["block"], "n": [len(h) for h in hits], "lines": list(map(_packed, hits))}).filter(pa.array([len(h) > 0 for h in hits]))

    def drop(left: pa.Table, right: pa.Table) -> pa.Table:
        newest = {}
        for hits in _unpacked(right["lines"], right["n"]):
            digests = np.stack([hits["key"], hits["mark"]], 1).tobytes()
            newest |= {digests[16 * i : 16 * i + 16]: doc for i, doc in enumerate(hits["newest"].tolist())}
        kept, n_lines, n_dropped = [], [], []
        for doc, lines in _documents(left):
            stay = [line for line in lines if newest.get(line_digest(line, least_chars), doc) == doc] if newest else lines
            kept.append(b"\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        text = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table({"doc_id": left["doc_id"], "kept": text, "n_lines": n_lines, "n_dropped": n_dropped})

    sent = texts.groupBy("block").applyInArrow(send, "block long, shard long, n long, lines binary")
    hits = sent.groupBy("shard").applyInArrow(answer, "block long, n long, lines binary")
    return texts.groupBy("block").cogroup(hits.groupBy("block")).applyInArrow(drop, "doc_id long, kept string, n_lines long, n_dropped long")


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the lines that at least three documents share."""
    kept = without_shared_lines(open_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
