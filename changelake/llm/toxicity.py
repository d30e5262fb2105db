"""Toxicity from confirmed examples and unlabelled text.

Few toxic texts are labelled and nobody vouches for the rest, so the classifier
learns from positives and unlabelled texts with a non-negative risk estimator:
the share of toxic texts among the unlabelled ones is taken out of their loss,
and the corrected part is kept from going below zero, which would mean
overfitting. Terms are words and word beginnings, so inflected insults count
together; Spark picks those that are more frequent in toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bounded_sample, held_out, open_table, whole_text
from .decontamination import words_of

ACCEPT = 0.3
_BEGINNING = 5


def terms(text: bytes) -> set[str]:
    """Distinct lower-case words of a text and, marked with a star, the beginnings of longer ones."""
    words = set(b" ".join(words_of(text)).decode().split(" ")) - {""}
    return words | {w[:_BEGINNING] + "*" for w in words if len(w) > _BEGINNING}


@dataclass(frozen=True)
class ToxicTerms:
    """Linear model: a weight for each term and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: bytes) -> float:
        found = self.weights.keys() & terms(text)
        return float(1 / (1 + np.exp(-(self.intercept + sum(self.weights[t] for t in sorted(found))))))


def fit_non_negative(
    x: np.ndarray, positive: np.ndarray, weight: np.ndarray, prior: float, steps: int = 400, decay: float = 3e-3
) -> np.ndarray:
    """Weights (intercept last) minimising the non-negative positive-unlabelled logistic risk.

    ``x`` holds distinct rows, ``weight`` how often each occurs, and ``positive``
    tells confirmed from unlabelled ones; ``prior`` is the share of positives
    among the unlabelled.
    """
    x = np.column_stack([x, np.ones(len(x))])
    p, u = x[positive], x[~positive]
    of_p, of_u = weight[positive] / weight[positive].sum(), weight[~positive] / weight[~positive].sum()
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score_p, score_u = p @ w, u @ w
        chance_p, chance_u = 1 / (1 + np.exp(-score_p)), 1 / (1 + np.exp(-score_u))
        # What unlabelled texts add as negatives, less the share of positives hidden among them.
        corrected = (of_u * chance_u) @ u - prior * (of_p * chance_p) @ p
        if of_u @ np.logaddexp(0, score_u) < prior * (of_p @ np.logaddexp(0, score_p)):
            slope = -corrected  # below zero: climb back instead of descending further
        else:
            slope = corrected - prior * (of_p * (1 - chance_p)) @ p
        slope[:-1] += decay * prior * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def _terms_column(text: Column, keep: frozenset[str] | None = None) -> Column:
    @F.arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (terms(t.as_py()) for t in batch.cast(pa.binary()))
            yield pa.array([sorted(r if keep is None else r & keep) for r in rows], pa.list_(pa.string()))

    return find(whole_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    positives: int = 5_000,
    unlabelled: int = 20_000,
    most_terms: int = 1_000,
    least_share: float = 0.02,
) -> ToxicTerms:
    """Learn from texts with ``labels.toxic = 1`` and from other texts, whose labels are not looked at.

    The fit takes at most about ``positives`` and ``unlabelled`` texts and the
    ``most_terms`` most telling terms, each in at least ``least_share`` of the
    toxic texts so that a few near copies do not make a term. ``prior`` defaults to the share of toxic
    rows among the labels. Without toxic examples every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0]
    if not share:
        return ToxicTerms({}, -np.inf)
    prior = prior or min(0.5, float(share))
    toxic = F.broadcast(bounded_sample(known.where("toxic = 1").select("doc_id").distinct(), positives, "doc_id"))
    # Held-out texts are left out altogether, not only their labels.
    others = bounded_sample(docs.where(~held_out()).select("doc_id", "text"), unlabelled, "doc_id")
    sample = (
        docs.select("doc_id", "text").join(toxic, "doc_id").select("text", F.lit(True).alias("positive"))
        .unionByName(others.select("text", F.lit(False).alias("positive")))
        .dropDuplicates(["text", "positive"])  # a text copied many times is still one example
        .checkpoint()
    )
    seen = sample.select("positive", F.explode(_terms_column(F.col("text"))).alias("term"))
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return ToxicTerms({}, -np.inf)
    counts = seen.groupBy("term").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    # How far a term's count in toxic texts lies above what the other texts suggest, in standard deviations.
    expected = (F.col("u") + 1) * n_toxic / n_other
    surplus = (F.col("p") - expected) / F.sqrt(F.greatest(expected, F.lit(1.0)))
    telling = (F.col("p") >= 3) & (F.col("p") > least_share * n_toxic) & (F.col("p") > 2 * expected) & (surplus > 3)
    names = sorted(r["term"] for r in counts.where(telling).orderBy(surplus.desc(), "term").limit(most_terms).collect())
    found = _terms_column(F.col("text"), frozenset(names)).alias("terms")
    rows = sample.select("positive", found).groupBy("positive", "terms").count().collect()
    at = {t: i for i, t in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, [at[t] for t in row["terms"]]] = 1
    weights = fit_non_negative(x, np.array([r["positive"] for r in rows]), np.array([r["count"] for r in rows], float), prior)
    return ToxicTerms(dict(zip(names, map(float, weights))), float(weights[-1]))


def toxicity_score(text: Column, model: ToxicTerms) -> Column:
    """Chance that a text is toxic, from 0 to 1. Null counts as an empty text, which is scored too."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch.cast(pa.binary())], pa.float64())

    return score(whole_text(text))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document and whether it was kept out of the fit."""
    docs = open_table(spark, root, "documents")
    model = fit_toxicity(docs, open_table(spark, root, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )
