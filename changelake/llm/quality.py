"""Text quality from document statistics.

Random Fourier features turn a dozen statistics of a text (shares of letter
cases, digits and symbols, repetition of words, lengths) into an approximate
Gaussian kernel space. Every task sums its part of the normal equations, the
sums are added up per matrix row, and the ridge solution is calibrated with
isotonic regression. Labels of any number can be used: what reaches the Spark
driver has the size of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, open_table, whole_text

ACCEPT = 0.7
_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".,;:?'\"-",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~()",
    "other": bytes(range(128, 256)),
}
STATISTICS = (*_GROUPS, "log_bytes", "word_length", "distinct_words", "distinct_lines")
_MEMBERS = np.array([[b in chars for b in range(256)] for chars in _GROUPS.values()], float)


def text_statistics(text: bytes) -> np.ndarray:
    """Statistics of a UTF-8 text, in the order of ``STATISTICS``; zeros if it is empty."""
    if not text:
        return np.zeros(len(STATISTICS))
    shares = _MEMBERS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    words, lines = text.split(), text.splitlines()
    n = max(1, len(words))
    return np.array(
        [
            *np.sqrt(shares),  # spreads small shares, where junk differs from prose
            np.log1p(len(text)) / 10,
            np.log1p(len(text) / n),
            len(set(words)) / n,
            len(set(lines)) / max(1, len(lines)),
        ]
    )


@dataclass(frozen=True)
class KernelRidge:
    """Ridge weights over random Fourier features, with an isotonic calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([np.ones(len(waves)), waves * np.sqrt(2 / len(self.phases))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.curve)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit over sorted ``x``: block centres and values."""
    blocks: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        blocks.append([a, b, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            a2, b2, w2 = blocks.pop()
            a1, b1, w1 = blocks.pop()
            blocks.append([(a1 * w1 + a2 * w2) / (w1 + w2), (b1 * w1 + b2 * w2) / (w1 + w2), w1 + w2])
    table = np.array(blocks)
    return table[:, 0], table[:, 1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def statistics_column(text: Column) -> Column:
    """``text_statistics`` as an array column."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_statistics(t.as_py()) for t in batch.cast(pa.binary())], pa.list_(pa.float64()))

    return measure(whole_text(text))


def _normal_equations(rows: DataFrame, model: KernelRidge) -> np.ndarray:
    """Sum of [features, label]' [features, label], added up in tasks and then per matrix row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)])
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"row": table["row"][:1], "sums": pa.array([_matrix(table["sums"].combine_chunks()).sum(0)])})

    schema = "row int, sums array<double>"
    sums = rows.select("x", "y").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["row"])])


def fit_quality(docs: DataFrame, labels: DataFrame, width: int = 256, ridge: float = 1e-4, seed: int = 7) -> KernelRidge:
    """Learn ``labels.quality`` (0 or 1) from the statistics of the labelled texts.

    Labels without a value and documents without a label are not used, nor is any
    column of the documents but the text. Without any labelled text, nothing is
    known against a document and every score is 1.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = docs.select("doc_id", statistics_column(F.col("text")).alias("x")).join(known, "doc_id").select("x", "y").checkpoint()
    moments = rows.select(
        F.count("*"), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))
    ).first()
    labelled = moments[0] > 0
    mean, deviation = np.array(moments[1:], float).reshape(2, -1) if labelled else np.ones((2, len(STATISTICS)))
    random = np.random.default_rng(seed)
    model = KernelRidge(
        mean,
        np.maximum(deviation, 1e-3),
        random.normal(size=(len(STATISTICS), width)) / np.sqrt(len(STATISTICS)),
        random.uniform(0, 2 * np.pi, width),
    )
    if not labelled:
        return replace(model, weights=np.zeros(width + 1), curve=(np.zeros(1), np.ones(1)))
    sums = _normal_equations(rows, model)
    gram, target = sums[:-1, :-1], sums[:-1, -1]
    weights = np.linalg.solve(gram + ridge * moments[0] * np.eye(len(gram)), target)
    model = replace(model, weights=weights)

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(np.round(np.clip(model.raw(_matrix(x)), -1, 2), 3))

    bins = rows.groupBy(raw("x").alias("x")).agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("x").collect()
    return replace(model, curve=isotonic(*(np.array([r[c] for r in bins], float) for c in ("x", "y", "n"))))


def quality_score(text: Column, model: KernelRidge) -> Column:
    """Chance that a text is good, from 0 to 1. Null counts as an empty text, which is scored too."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.cast(pa.binary())]
            yield pa.array(model.score(np.array(rows)) if rows else [], pa.float64())

    return score(whole_text(text))


def fit_on_training_rows(docs: DataFrame, labels: DataFrame) -> KernelRidge:
    """Fit without the rows kept for evaluation."""
    return fit_quality(docs, labels.where(~held_out()))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it was kept out of the fit."""
    docs = open_table(spark, root, "documents")
    model = fit_on_training_rows(docs, open_table(spark, root, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )
