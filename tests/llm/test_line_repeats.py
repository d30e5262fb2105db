"""Shared lines against a count of all lines by hand."""

import hashlib
from collections import defaultdict

import numpy as np

from changelake.llm.line_repeats import PerfectHash, shared_line_report, without_shared_lines
from tests.llm.conftest import invented_text


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def by_hand(docs, least=3):
    holders = defaultdict(list)
    for row, (doc, text) in enumerate(docs):
        for key in {key_of(line) for line in (text or "").split("\n")}:
            holders[key].append(-1 if doc is None else doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = []
        for line in lines:
            held = holders[key_of(line)]
            if len(key_of(line)) < 20 or len(held) < least or max(held) == (-1 if doc is None else doc):
                stay.append(line)
        out.append((doc or 0, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def test_kept_lines_equal_a_count_by_hand(spark, odd_docs, odd_rows, no_docs):
    shared = [invented_text(i, 8) for i in range(40)]
    twenty, nineteen = "é" * 20, "é" * 19
    texts = [
        "\n".join([" \t" + shared[j] if i % 2 else shared[j].upper() + "\r" for j in range(40) if (i * j) % 7 < 3] + [twenty, nineteen, f"own line of document {i}", ""])
        for i in range(50)
    ]
    rows = [(1_000 + i, t) for i, t in enumerate(texts)] + [(None, shared[1]), (None, shared[1])]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    want = by_hand([(r[0], r[1]) for r in odd_rows] + rows)
    for size in (8 << 20, 10_000):  # one block, and many
        got = without_shared_lines(docs, block_bytes=size).collect()
        assert sorted((r["doc_id"] or 0, *tuple(r)[1:]) for r in got) == want
    assert without_shared_lines(no_docs).isEmpty()


def test_places_are_perfect_and_minimal():
    numbers = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000, np.uint64))
    for keys in (numbers, numbers[:1], numbers[:0]):
        assert sorted(PerfectHash(keys).places(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash(numbers).words) * 64 < 4 * len(numbers)


def test_report(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    want = [(doc, n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for doc, kept, n, dropped in by_hand(docs)]
    assert sorted(map(tuple, shared_line_report(spark, odd).collect())) == want
