"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark items are cut into windows of consecutive words. Every distinct word
of the benchmark becomes one character, so a document turns into a string with
a character per word (a blank for words no item has) and the automaton reads it
once, whatever the number of items. Hits are word positions, which map back to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text

WINDOW = 13

# Bytes of words after lower-casing A-Z: digits, a-z and all of non-ASCII UTF-8.
_NORMALISED = bytes(
    i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FIRST_CODE = 0x10000  # one code point per benchmark word, above the surrogates
_MAX_WORDS = 1_000_000

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def normalised(text: bytes) -> bytes:
    """A UTF-8 text with a blank for every byte outside words and A-Z in lower case."""
    return text.translate(_NORMALISED)


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return normalised(text).split()


class WindowIndex:
    """The automaton over the windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item_id, words in items:
            coded = "".join(self.codes.setdefault(w, chr(_FIRST_CODE + len(self.codes))) for w in words)
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[i : i + window], set()).update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        self.empty = not owners
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, np.ndarray | None, set[str]]:
        """Number of words, mask of hit words (None without any), ids of items found."""
        words = words_of(text)
        if self.empty:
            return len(words), None, set()
        get = self.codes.get
        hit, found = None, set()
        for end, (length, ids) in self.automaton.iter("".join([get(w, " ") for w in words])):
            if hit is None:
                hit = np.zeros(len(words), bool)
            hit[end - length + 1 : end + 1] = True
            found |= ids
        return len(words), hit, found


def _runs(hit: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return edges.reshape(-1, 2)


def _hits(indexes: list[WindowIndex], text: bytes) -> dict:
    n_words, mask, found = 0, None, set()
    for index in indexes:
        n_words, hit, ids = index.scan(text)
        mask = hit if mask is None else mask if hit is None else mask | hit
        found |= ids
    if mask is None:
        return {"n_words": n_words, "n_hit": 0, "items": [], "spans": []}
    at = [m.span() for m in _WORD.finditer(text.decode())]
    spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in _runs(mask)]
    return {"n_words": n_words, "n_hit": int(mask.sum()), "items": sorted(found), "spans": spans}


def _pieces(item: tuple[str | None, str], window: int, most: int) -> Iterator[tuple[str | None, list[bytes]]]:
    """An item's words, in pieces of at most ``most`` words that share no window and miss none."""
    words = words_of(item[1].encode())
    for start in range(0, max(1, len(words) - window + 1), most - window + 1):
        yield item[0], words[start : start + most]


def item_blocks(items: list[tuple[str | None, str]], window: int = WINDOW, most: int = _MAX_WORDS) -> list[list[tuple[str | None, list[bytes]]]]:
    """Items as words, in blocks of at most ``most`` words, which fit the code points of one automaton."""
    blocks, size = [[]], 0
    for piece in (p for item in items for p in _pieces(item, window, most)):
        if blocks[-1] and size + len(piece[1]) > most:
            blocks.append([])
            size = 0
        blocks[-1].append(piece)
        size += len(piece[1])
    return blocks


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Where windows of benchmark items occur in a text column.

    ``benchmark`` has ``item_id`` and ``text``; it is a curated test suite, read
    whole and sent to every task. An item of fewer than ``window`` words is one
    window, one without words is ignored, and an item without an id marks words
    but is not listed. The result is a struct: ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (ids found, sorted as strings) and
    ``spans`` (character offsets of the hit runs in the original text).
    """
    rows = benchmark.select(F.col("item_id").cast("string"), whole_text()).distinct().collect()
    blocks = benchmark.sparkSession.sparkContext.broadcast(item_blocks([tuple(r) for r in rows], window))

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = [WindowIndex(b, window) for b in blocks.value]
        for batch in batches:
            yield pa.array([_hits(indexes, t) for t in batch.cast(pa.binary()).to_pylist()], _HITS)

    return scan(whole_text(text))


def is_contaminated(hits: Column) -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, all columns kept.

    Null and empty texts have no words and stay.
    """
    return docs.where(~is_contaminated(benchmark_hits(F.col("text"), benchmark)))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its words, the words shared with benchmark items, and the verdict."""
    docs = open_table(spark, root, "documents")
    hits = F.col("hits")
    return docs.select("doc_id", benchmark_hits(F.col("text"), open_table(spark, root, "benchmark")).alias("hits")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
        hits["spans"].alias("spans"),
    )
