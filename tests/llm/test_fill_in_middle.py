"""Examples rotated by parts against plain string joins, and back again."""

import hashlib
import re

from pyspark.sql import functions as F

from changelake.llm.fill_in_middle import fill_in_middle, fill_in_middle_report, restored
from tests.llm.conftest import invented_text

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def by_hand(key, text, rate=100):
    text = text or ""
    units = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def lines(seed):
    return "\n".join(invented_text(seed * 100 + i, i % 5) + "é\U0001f600"[: i % 3] for i in range(seed % 17)) + "\n" * (seed % 3)


def test_examples_equal_plain_joins_and_restore(spark, odd_docs, odd_rows, no_docs):
    rows = [(100 + i, lines(i)) for i in range(60)] + [(1, "a\n<S>\nb"), (2, "\n"), (3, "<\nP>\n<P\n>")]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [(r[0], r[1]) for r in odd_rows] + rows
    for rate in (100, 40):
        e = F.col("e")
        made = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id"), rate=rate).alias("e"))
        got = made.select("doc_id", "text", "e.*", restored(e["output"], e["form"]).alias("back")).collect()
        assert all(r["back"] == (r["text"] or "") for r in got)
        found = sorted((r["doc_id"] or 0, r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in got if r["text"])
        want = sorted((k or 0, *by_hand(k, t, rate)) for k, t in texts if t)
        assert repr(found) == repr(want)
    assert no_docs.select(fill_in_middle(F.col("text"), F.col("doc_id"))).isEmpty()


def test_report_digests(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = fill_in_middle_report(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, output = by_hand(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r) == (r["doc_id"], n, form, prefix, middle, sha(output), sha(texts[r["doc_id"]]))
