"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns the pieces of the packed sequences with
their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import open_table
from changelake.llm.decontamination import decontaminated
from changelake.llm.near_duplicates import one_of_each_class
from changelake.llm.packing import packed
from changelake.llm.pii import fit_on_corpus, redacted
from changelake.llm.quality import ACCEPT, fit_on_training_rows, quality_score
from changelake.session import new_run_dir, ship_package


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_on_training_rows(docs, open_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPT)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return decontaminated(docs, open_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    ship_package(spark)
    clean = docs.withColumn("text", redacted(F.col("text"), fit_on_corpus(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack everything left into sequences of 1024 tokens, ids included."""
    ship_package(spark)
    return packed(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
