"""Weights and draws against a count of every n-gram by hand."""

import hashlib
import math
from collections import Counter
from zlib import crc32

import pyarrow as pa

from changelake.llm.importance import in_parts, resampled, resampling_report
from tests.llm.test_decontamination import words


def features(text):
    w = words(text)
    runs = [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    return len(w), [crc32(r.encode()) % 10_000 for r in runs]


def by_hand(docs, target, share=5, least=20):
    """Per document: its n-grams, weight and noisy score, and its rank if drawn."""
    found = [(k, *features(t)) for k, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    far, near = sum(s.values()) + 10_000.0, sum(t.values()) + 10_000.0
    rows = []
    for key, n, f in found:
        weight = sum(c * math.floor(1000 * math.log((t[b] + 1.0) * far / ((s[b] + 1.0) * near))) for b, c in Counter(f).items())
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((-r[4], r[0] if r[0] is not None else -1) for r in rows if r[1] >= least)
    rank = {r: i + 1 for i, r in enumerate(order[: share * len(order) // 100])}
    return sorted((k or 0, f, w, s, rank.get((-s, k)) if n >= least else None) for k, n, f, w, s in rows)


def test_draws_equal_a_count_by_hand(spark, odd_docs, odd_rows, no_docs):
    target = odd_docs.where("doc_id in (1, 9)").select("text")
    rows = [(r[0], r[1]) for r in odd_rows]
    want = by_hand(rows, [t for k, t in rows if k in (1, 9)], share=50)
    got = resampled(odd_docs, target, share=50).collect()
    assert repr(sorted((r["doc_id"] or 0, r["n_features"], r["weight"], r["score"], r["rank"]) for r in got)) == repr(want)
    assert resampled(no_docs, target).isEmpty()
    assert resampled(odd_docs, no_docs, share=100).where("rank is not null").count() == sum(len(words(t)) >= 20 for _, t in rows)


def test_report(spark, odd):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(*cols[name]).collect()]
    cols = {"documents": ("doc_id", "text"), "benchmark": ("text",)}
    want = by_hand(read("documents"), [t for (t,) in read("benchmark")])
    got = sorted(tuple(r)[:5] for r in resampling_report(spark, odd).collect())
    assert repr(got) == repr(want)


def test_parts_keep_every_text_whole():
    texts = [b"", b"a" * 30, b"b", b"", b"c" * 9, b"d" * 9]
    parts = list(in_parts(pa.array(texts), 10))
    assert sum(parts, []) == texts and len(parts) > 2
    assert list(in_parts(pa.array([], pa.binary()))) == []
