"""Importance resampling towards a target distribution.

Texts are described by hashed n-grams of up to three words. How much commoner a
bucket of n-grams is in the target than in the corpus is its gain, the sum of
gains weighs a document, and documents are drawn without replacement by adding
random Gumbel noise to their weights and taking the highest.

A batch of texts is joined with a separator that no word contains, one pass of a
regular expression finds all words of the batch, and n-grams that span a
separator are masked before anything is counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import positions
from .common import open_table, whole_text
from .decontamination import normalised

BUCKETS = 10_000
LONGEST = 3
SEED = 42
LEAST_WORDS = 20
SHARE = 5  # per cent of the documents that are long enough
_AT_A_TIME = 4_000_000  # bytes of text whose n-grams are held at a time
_END = b"\0"  # normalised texts hold no such byte
_WORD = re.compile(rb"\0|[^\0 ]+")


def ngram_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the text and bucket of every run of 1 to ``LONGEST`` words."""
    words = _WORD.findall(b"".join([normalised(t) + _END for t in texts]))
    ends, at = np.zeros(len(texts), np.int64), -1
    for i in range(len(texts)):
        at = ends[i] = words.index(_END, at + 1)
    text = np.searchsorted(ends, np.arange(len(words)))
    spaced = [b" " + w for w in words]
    owners, found, hashes = [], [], [crc32(w) for w in words]
    for n in range(LONGEST):
        if n:  # a hash goes on where that of the shorter run ended
            hashes = list(map(crc32, spaced[n:], hashes))
        first, last = np.arange(len(hashes)), np.arange(n, n + len(hashes))
        within = (text[first] == text[last]) & (last != ends[text[last]])
        owners.append(text[first][within])
        found.append(np.array(hashes, np.int64)[within] % buckets)
    return np.diff(ends, prepend=-1) - 1, np.concatenate(owners), np.concatenate(found)


def in_parts(texts: pa.Array, size: int = _AT_A_TIME) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``size`` bytes in all; each text stays whole."""
    texts = texts.cast(pa.large_binary())
    length = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    part = (np.cumsum(length) - length) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield texts[start:end].to_pylist()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket.

    Each task sends one row per bucket, and the totals, a fixed number, come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_parts(batch.column(0)):
                total += np.bincount(ngram_buckets(part, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, both smoothed by one."""
    buckets = len(corpus)
    far, near = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * far / ((s + 1.0) * near))) for s, t in zip(corpus.tolist(), target.tolist())])


def weighed(text: Column, gain: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight`` (the sum of their gains)."""
    gain = gain.astype(float)  # sums stay whole numbers far below 2^53

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [np.zeros((3, 0), np.int64)]
            for part in in_parts(batch):
                words, owner, bucket = ngram_buckets(part, len(gain))
                n = np.bincount(owner, minlength=len(part))
                done.append(np.stack([words, n, np.bincount(owner, gain[bucket], len(part)).astype(np.int64)]))
            yield pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(done, 1))), ["n_words", "n_features", "weight"])

    return weigh(whole_text(text))


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the row's key."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(F.lit(-1000.0) * F.log(-F.log((draw.cast("double") + 0.5) / F.lit(4294967296.0))))


def resampled(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's weight, its noisy score, and its rank among those drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored. ``share`` per cent of the documents with at least ``least_words``
    words are drawn, the highest scores first and ties by ``doc_id``; ``rank`` is
    null for the rest. Null and empty texts have no n-grams and weight 0. Repeated
    rows are all weighed and drawn on their own; a null id counts as the lowest.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = docs.select("doc_id", weighed(F.col("text"), gain).alias("w")).select("doc_id", "w.*")
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    eligible = F.col("n_words") >= least_words
    drawn = share * scored.where(eligible).count() // 100
    place = positions(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()], "rank")
    return place.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's kind of text, and which ones are drawn."""
    drawn = resampled(open_table(spark, root, "documents"), open_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
