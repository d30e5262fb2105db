"""Near copies and repeated strings against brute force."""

from collections import Counter
from itertools import combinations

from changelake.llm import near_duplicates
from changelake.llm.near_duplicates import banding, near_duplicate_classes, one_of_each_class
from changelake.llm.repeats import without_repeats
from tests.llm.conftest import SCHEMA, invented_text, invented_words
from tests.llm.test_decontamination import words


def runs(text, n=5):
    w = words(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def classes_by_hand(rows):
    sets, links, group = [runs(t) for _, t in rows], [0] * len(rows), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return Counter((key, least[group[i]], links[i]) for i, (key, _) in enumerate(rows))


def test_classes_and_links_equal_all_pairs(spark, odd_docs, odd_rows, no_docs):
    # A large group of near copies, more than one block, each with one or two words of its own.
    text = invented_words(8, 150)
    copies = [(1_000 + i, " ".join([*text[: i % 140], f"own{i}", *text[i % 140 + 1 :]])) for i in range(300)]
    extra = spark.createDataFrame(copies, "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    got = Counter(tuple(r) for r in near_duplicate_classes(docs).collect())
    assert got == classes_by_hand([(r[0], r[1]) for r in odd_rows] + copies)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 1_000]
    assert near_duplicate_classes(no_docs).isEmpty()


def test_one_stays_of_each_class_also_where_members_do_not_resemble_their_leader(spark, monkeypatch):
    # Chains: each text has some words of its own and is close only to its neighbours. Blocks of four
    # sets leave most links to the second comparison.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = []
    for chain in range(3):
        text = invented_words(50 + chain, 130)
        for i in range(25):
            text = [*text[: 5 * i], f"new{chain}x{i}", *text[5 * i + 1 :]]
            rows.append((100 * chain + i, " ".join(text)))
    for i in range(20):  # a group whose members all resemble each other
        text = invented_words(60, 200)
        rows.append((1_000 + i, " ".join([*text[: 9 * i], f"own{i}", *text[9 * i + 1 :]])))
    want = {least for _, least, _ in classes_by_hand(rows)}
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"] for r in kept.collect()} == want and len(want) < 10


def test_bands_reach_the_recall():
    bands, rows = banding(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999


def test_repeated_bytes_equal_a_count_of_all_strings(spark, odd_docs, odd_rows, no_docs):
    passage = invented_text(11, 60)
    more = [(100 + i, f"{invented_text(20 + i, 30)} {passage[i : 320 - i]} {invented_text(40 + i, 30)}") for i in range(6)]
    more.append((110, passage + passage[:250]))
    docs = odd_docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    texts = [(r[0], (r[1] or "").encode()) for r in odd_rows] + [(k, t.encode()) for k, t in more]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for key, t in texts:
        gone = set()
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone |= set(range(i, i + 200))
        want[key, bytes(b for i, b in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone)] += 1
    got = Counter((r["doc_id"], bytes(r["kept"]), len(r["removed"])) for r in without_repeats(docs).collect())
    assert got == want
    assert without_repeats(no_docs).isEmpty()


def test_schema_has_clashing_names():
    assert {"row", "spans", "set_id", "block"} <= {c.split()[0] for c in SCHEMA.split(", ")}
