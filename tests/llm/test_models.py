"""Classifiers by their accuracy on rows kept out of the fit; all texts are made up."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelake.llm import domain_selection
from changelake.llm.common import held_out
from changelake.llm.domain_selection import count_grams, cross_entropy_difference, grams_of, token_losses
from changelake.llm.quality import fit_on_training_rows, isotonic, quality_score
from changelake.llm.toxicity import fit_toxicity, toxicity_score
from tests.llm.conftest import invented_words

RUDE = ["grumblefoot", "snotwhistle", "mudbrain"]


@pytest.fixture(scope="module")
def labelled(spark):
    r, rows = random.Random(5), []
    for i in range(600):
        text, junk, rude = invented_words(i, r.randint(20, 80)), i % 5 == 0, i % 4 == 1
        if rude:
            text[r.randrange(len(text))] = r.choice(RUDE)
        rows.append((i, " ".join(w.upper() + "!!" for w in text) if junk else " ".join(text) + ".", int(not junk), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").checkpoint()
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def accuracy(docs, labels, score, label, threshold):
    rows = docs.select("doc_id", score.alias("s")).join(labels.where(held_out()), "doc_id").collect()
    return np.mean([(r["s"] >= threshold) == r[label] for r in rows])


def test_quality_of_unseen_rows(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = fit_on_training_rows(docs, labels)
    assert accuracy(docs, labels, quality_score(F.col("text"), model), "quality", 0.7) > 0.97
    scores = [r["s"] for r in odd_docs.select(quality_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    unknown = fit_on_training_rows(no_docs, labels)
    assert {r["s"] for r in odd_docs.select(quality_score(F.col("text"), unknown).alias("s")).collect()} == {1.0}


def test_isotonic_fit_never_falls():
    x, y = isotonic(np.arange(6.0), np.array([0, 0.6, 0.4, 0.5, 1, 0.9]), np.ones(6))
    assert (np.diff(y) > 0).all() and np.allclose(y, [0, 0.5, 0.95]) and np.allclose(x, [0, 2, 4.5])


def test_toxicity_of_unseen_rows(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.where(~held_out()))
    assert accuracy(docs, labels, toxicity_score(F.col("text"), model), "toxic", 0.3) > 0.97
    assert all(0 <= r["s"] < 0.3 for r in odd_docs.select(toxicity_score(F.col("text"), model).alias("s")).collect())
    unknown = fit_toxicity(no_docs, labels)
    assert {r["s"] for r in odd_docs.select(toxicity_score(F.col("text"), unknown).alias("s")).collect()} == {0.0}


def test_losses_are_those_of_interpolated_counts():
    texts = [b"abracadabra", b"", b"cab", "é\U0001f600".encode()]
    keys, n, of_trusted = count_grams(pa.chunked_array([texts]), np.array([1, 0, 0, 1]))
    order = np.argsort(keys)
    padded = [bytes(5) + t for t in texts]

    def chance(some, context, byte):
        ends = [t[: i + 1] for t in some for i in range(4, len(t))]
        own = sum(e.endswith(context + byte) for e in ends)
        lower = chance(some, context[1:], byte) if context else 1 / 256
        return (own + 5 * lower) / (sum(e.endswith(context) for e in ends) + 5)

    for counts, some in ((n, padded), (of_trusted, [padded[0], padded[3]])):
        losses = token_losses(grams_of(texts), keys[order], counts[order].astype(float))
        each = [(t[i - 4 : i], t[i : i + 1]) for t in padded for i in range(4, len(t))]
        tokens = [j for j, t in enumerate(i for t in padded for i in range(4, len(t))) if t > 4]
        assert np.allclose(losses[tokens], [-np.log2(chance(some, *each[j])) for j in tokens])


def test_text_like_the_target_scores_lower(labelled, odd_docs, no_docs):
    docs, labels = labelled
    trusted = labels.where("quality = 1")
    losses = cross_entropy_difference(docs, trusted)
    rows = losses.join(labels, "doc_id").collect()
    assert len(rows) == docs.count()
    means = [np.mean([r["target_loss"] - r["background_loss"] for r in rows if r["quality"] == q]) for q in (0, 1)]
    assert means[1] < 0 < means[0]
    # Totals cover the whole corpus, however it is dealt into blocks.
    dealt = {r["doc_id"]: r for r in cross_entropy_difference(docs, trusted, block_bytes=20_000).collect()}
    assert all(np.allclose(dealt[r["doc_id"]][1:], r[1:4]) for r in rows)


def test_losses_of_odd_rows(odd_docs, no_docs):
    rows = cross_entropy_difference(odd_docs, odd_docs.where("doc_id = 1 or doc_id is null")).collect()
    assert len(rows) == odd_docs.count()
    odd = {r["doc_id"]: r for r in rows}
    assert odd[4]["n_tokens"] == 0 and odd[4]["target_loss"] is None and odd[7]["n_tokens"] == 3
    assert {r["target_loss"] for r in cross_entropy_difference(odd_docs, no_docs).collect()} == {None, 8.0}
    assert cross_entropy_difference(no_docs, no_docs).isEmpty()


def test_word_order_reaches_the_score(spark):
    # Both kinds of text have the same words; only their order differs, beyond the reach of five bytes.
    names = ["elephants", "crocodiles", "butterflies", "salamanders", "chimpanzees", "woodpeckers"]
    r, rows = random.Random(3), []
    for i in range(400):
        at = [r.randrange(6) for _ in range(30)]
        step = 1 if i % 2 else 5
        rows.append((i, " ".join(f"{names[a]} among {names[(a + step) % 6]} and" for a in at)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    losses = cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 and doc_id < 200")).where("doc_id >= 200").collect()
    score = {r["doc_id"]: r["target_loss"] - r["background_loss"] for r in losses}
    assert max(s for i, s in score.items() if i % 2) < min(s for i, s in score.items() if i % 2 == 0)


def test_word_losses_equal_a_count_by_hand(spark):
    r, names = random.Random(5), ["ant", "bee", "cow", "dog"]
    texts = [" ".join(r.choice(names) for _ in range(r.randint(1, 12))) for _ in range(30)]
    rows, trusted = list(enumerate(texts)), set(range(0, 30, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x["doc_id"]: tuple(x)[1:] for x in cross_entropy_difference(docs, docs.where("doc_id % 3 = 0"), block_bytes=300).collect()}

    def words(t):
        return re.findall(" ?[a-z]+", t)

    for which, some in ((1, [t for i, t in rows if i in trusted]), (2, texts)):
        spelled = {}
        for i, text in rows:
            loss = 0
            chars, at = ["\0"] * 4 + list(text), 4
            for k, word in enumerate(words(text)):
                lowest = 1.0
                for c in word:
                    key = (*chars[at - 4 : at], c)
                    if key not in spelled:
                        spelled[key] = byte_chance(some, key)
                    lowest *= spelled[key]
                    at += 1
                loss -= np.log2(word_chance([["^", *words(t)] for t in some], ["^", *words(text)], k + 1, lowest))
            assert np.isclose(got[i][which], loss / len(text))


def byte_chance(some, run):
    padded = ["\0" * 5 + t for t in some]
    p = 1 / 256
    for n in range(1, 6):
        own, before = "".join(run[5 - n :]), "".join(run[5 - n : 4])
        ends = lambda x: sum(t[: i + 1].endswith(x) for t in padded for i in range(4, len(t)))
        p = (ends(own) + 5 * p) / (ends(before) + 5)
    return p


def word_chance(some, text, k, lowest):
    """The chance of word ``k`` after those before it; "^" stands before each text."""
    count = lambda run: sum(t[i + 1 - len(run) : i + 1] == run for t in some for i in range(len(run) - 1 if run else 0, len(t)))
    p = lowest
    for n in range(1, min(3, k + 1) + 1):
        p = (count(text[k - n + 1 : k + 1]) + 5 * p) / (count(text[k - n + 1 : k]) + 5)
    if k == 1:  # what stands two words before the first one is the same for all
        p = (count(text[:2]) + 5 * p) / (count(text[:1]) + 5)
    return p


def test_memory_of_scoring_a_block(monkeypatch):
    monkeypatch.setattr(domain_selection, "_AT_A_TIME", 400_000)
    texts = pa.chunked_array([[" ".join(invented_words(i % 50, 200)) for i in range(3000)]])
    size, bits = sum(len(t) for t in texts.to_pylist()), 48
    totals = domain_selection.block_counts(texts, np.ones(len(texts), np.int64), bits)[1].astype(float)
    tracemalloc.start()
    try:
        near, far = domain_selection.block_losses(texts, totals, bits)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(near, far) and len(near) == len(texts) and near.min() > 0
    assert peak < 18 * size
