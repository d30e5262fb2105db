import re

from pyspark.sql import functions as F

from changelake.llm.decontamination import benchmark_hits, decontaminated, item_blocks
from tests.llm.conftest import invented_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for key, item in items:
        w = words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for j in range(len(doc) - len(part) + 1):
                if doc[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(key))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_a_search_by_hand(spark, odd_docs, odd_rows):
    base = words(odd_rows[0][1])
    items = [(10, " ".join(base[20:45]).upper()), (9, "One!"), (8, None), (7, "..."), (6, " ".join(invented_words(5, 30))), (5, " ".join(base[40:52]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = odd_docs.select("doc_id", "text", benchmark_hits(F.col("text"), benchmark).alias("h")).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        assert (r["h"]["n_words"], r["h"]["n_hit"], r["h"]["items"]) == by_hand(r["text"], items), r["doc_id"]
    spans = next(r for r in got if r["doc_id"] == 1)["h"]["spans"]
    assert [words(odd_rows[0][1][s["start"] : s["end"]]) for s in spans] == [base[20:52]]


def test_only_contaminated_documents_go(spark, odd_docs, no_docs, odd_rows):
    benchmark = spark.createDataFrame([(1, odd_rows[0][1])], "item_id long, text string")
    kept = decontaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 4, 5, 6, 7, 7, 9, 10]
    assert decontaminated(no_docs, benchmark).isEmpty()
    assert decontaminated(odd_docs, benchmark.limit(0)).count() == len(odd_rows)


def test_large_items_are_split_without_losing_a_window():
    text = "-".join(invented_words(12, 70))  # one word by white space
    blocks = item_blocks([(1, text), (2, "one two"), (3, None or "")], 13, most=20)
    assert max(sum(len(w) for _, w in b) for b in blocks) <= 20
    runs = [b" ".join(w[i : i + 13]).decode() for b in blocks for _, w in b for i in range(max(1, len(w) - 12)) if w]
    want = [" ".join(words(text)[i : i + 13]) for i in range(len(words(text)) - 12)]
    assert sorted(runs) == sorted([*want, "one two"])
