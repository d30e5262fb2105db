"""Data selection by cross-entropy difference.

Two models, one of trusted texts and one of the whole corpus, have the same
orders, smoothing and vocabulary, so their losses on a text compare directly.
Each counts runs of up to three words, and falls back on runs of bytes for how a
word is spelled, so no script needs a vocabulary of its own. Losses are given per
byte. Every n-gram of every document is counted, and the tables of counts grow
with the corpus: they stay distributed. Documents are dealt into
blocks, and n-grams into shards by ranges of their hashes. A block sends each
shard one packed row: the sorted hashes of its distinct n-grams as differences,
and their counts. The shard answers with the corpus totals alone, in the same
order, and the block counts its n-grams again to know which they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text
from .shingles import mixed

ORDER = 5
WORDS = 3
BLOCK_BYTES = 12 << 20
_AT_A_TIME = 2_000_000  # bytes of text turned into n-grams at a time
_SIZE = 48  # bits of a number that hold the n-gram; its order stands above them
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# White space, letters and digits (all of them beyond ASCII), and the rest.
_KIND = np.array([0 if chr(b).isspace() and b < 128 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.int8)


def grams_of(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """One number per byte, made of it and the ``order - 1`` bytes before it, the latest lowest.

    Zeros stand for what precedes a text. Each text begins with one more number,
    for the place before its first byte, which is the context of that byte.
    """
    pad = bytes(order)
    padded = np.frombuffer(pad.join([b"", *texts]), np.uint8).astype(np.int64)
    number = np.zeros(len(padded), np.int64)
    for back in range(order):
        number[back:] |= padded[: len(padded) - back] << 8 * back
    starts = np.cumsum([0, *(len(t) + order for t in texts[:-1])])
    keep = np.ones(len(padded), bool)
    keep[(starts[:, None] + np.arange(order - 1)).ravel()] = False
    return number[keep]


def word_grams(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start in the numbers of ``grams_of``, which of them are text starts, and n-grams by order.

    A word takes the white space before it along. The place before each text
    counts as a word, the context of its first one. Row ``n`` of the n-grams has
    a number for each word and the ``n - 1`` words before it.
    """
    data = np.frombuffer(b"\0".join([b"", *texts]), np.uint8)
    first = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    kind = _KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = (kind[1:] != kind[:-1]) & (kind[:-1] != 0)
    new[first] = new[first + 1] = True
    starts = np.flatnonzero(new[:-1])
    sizes = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(sizes.max(), _FACTOR))
    word = mixed(np.add.reduceat((data + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(starts, sizes)], starts))
    begins = np.isin(starts, first, assume_unique=True)
    word[begins] = 1
    place = np.arange(len(word)) - np.maximum.accumulate(np.where(begins, np.arange(len(word)), 0))
    number = np.zeros((words + 1, len(word)), np.uint64)
    for n in range(1, words + 1):
        number[n] = mixed(number[n - 1] * _FACTOR + np.where(place >= n - 1, np.roll(word, n - 1), np.uint64(0)) + np.uint64(n))
    return starts, begins, number


def _of_order(number: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes of each n-gram, told apart from those of other orders."""
    return (n << _SIZE) | (number & ((1 << 8 * n) - 1))


def _batches(texts: pa.ChunkedArray) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive texts of about ``_AT_A_TIME`` bytes in all, and their places."""
    start, batch, held = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        batch.append(text.as_py())
        held += len(batch[-1])
        if held >= _AT_A_TIME:
            yield slice(start, i + 1), batch
            start, batch, held = i + 1, [], 0
    if batch:
        yield slice(start, len(texts)), batch


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    found, place = np.unique(keys, return_inverse=True)
    return found, *(np.bincount(place, c, len(found)).astype(np.int64) for c in counts)


def count_grams(texts: pa.ChunkedArray, trusted: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, ...]:
    """Distinct n-grams of orders 0 to ``order``, with their counts in all texts and in trusted ones."""
    parts = [(np.zeros(0, np.int64),) * 3]
    for rows, batch in _batches(texts):
        of_trusted = np.repeat(trusted[rows], [len(t) + 1 for t in batch])
        marked, n = np.unique(grams_of(batch, order) << 1 | of_trusted, return_counts=True)
        parts.append((marked >> 1, n, n * (marked & 1)))
    longest = _summed(*(np.concatenate(p) for p in zip(*parts)))
    levels = [_summed(_of_order(longest[0], n), *longest[1:]) for n in range(order + 1)]
    return tuple(np.concatenate(p) for p in zip(*levels))


def word_losses(spelled: np.ndarray, counts: list[np.ndarray], smoothing: float = 5.0) -> np.ndarray:
    """Negative log2 probability of each word after the words before it.

    ``spelled`` has the losses of the words as strings of bytes, the lowest
    order; the others are interpolated as in ``token_losses``. Entry ``n`` of
    ``counts`` has the count of each word's n-gram.
    """
    loss = spelled
    for before, own in zip(counts[:-1], counts[1:]):
        with np.errstate(divide="ignore"):
            gain = np.logaddexp2(np.log2(own / smoothing) + loss, 0)
        loss = loss - gain + np.log2(1 + np.roll(before, 1) / smoothing)
    return loss


def token_losses(number: np.ndarray, keys: np.ndarray, counts: np.ndarray, order: int = ORDER, smoothing: float = 5.0) -> np.ndarray:
    """Negative log2 probability of each n-gram's last byte.

    ``keys`` are sorted n-grams of all orders, ``counts`` their counts, in a row
    for each model if there are several. Each
    order is interpolated with the one below, down to a uniform distribution;
    ``smoothing`` is the weight of the lower order in tokens. What the bytes
    leave of 1 is the chance that the text ends.
    """
    chance = np.full(len(number), 1 / 256)
    for n in range(1, order + 1):
        own = counts[..., np.searchsorted(keys, _of_order(number, n))]
        before = counts[..., np.searchsorted(keys, _of_order(number >> 8, n - 1))]
        chance = (own + smoothing * chance) / (before + smoothing)
    return -np.log2(chance)


def hash_bits(size: int) -> int:
    """Bits of a hash with which fewer than one in a thousand n-grams of ``size`` bytes of text share theirs."""
    return min(63, max(40, size.bit_length() + 9))


def _hashed_bytes(keys: np.ndarray, bits: int) -> np.ndarray:
    return mixed(keys.view(np.uint64) + np.uint64(1)) >> np.uint64(64 - bits)  # 0 is the empty run of words


def _block_words(texts: pa.ChunkedArray, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which words of a block stand for text starts, and for each order the hash of the n-gram ending in each word."""
    begins, numbers = [np.zeros(0, bool)], [[np.zeros(0, np.uint64)] for _ in range(WORDS)]
    for _, batch in _batches(texts):
        _, begin, number = word_grams(batch)
        begins.append(begin)
        for held, row in zip(numbers, number[1:]):
            held.append(row >> np.uint64(64 - bits))
    return np.concatenate(begins), [np.concatenate(numbers.pop(0)) for _ in range(WORDS)]


def _distinct(hashes: list[np.ndarray]) -> np.ndarray:
    """Sorted distinct hashes, always with the empty run; a sort takes less time and memory than np.unique's hash table."""
    found = np.sort(np.concatenate([np.zeros(1, np.uint64), *hashes]))
    return found[np.append(True, found[1:] != found[:-1])]


def block_counts(texts: pa.ChunkedArray, trusted: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a block's n-grams, of bytes and of words, and their counts in all texts and in trusted ones."""
    keys, *counts = count_grams(texts, trusted)
    begins, words = _block_words(texts, bits)
    of_trusted = trusted[np.cumsum(begins) - 1].astype(np.uint64)
    levels = [(_hashed_bytes(keys, bits), *counts), (np.zeros(1, np.uint64), [len(of_trusted)], [of_trusted.sum()])]
    while words:
        marked, n = np.unique(words.pop() << np.uint64(1) | of_trusted, return_counts=True)
        levels.append((marked >> np.uint64(1), n, n * (marked & np.uint64(1)).astype(np.int64)))
    hashes = _distinct([k for k, *_ in levels])
    totals = np.zeros((2, len(hashes)), np.uint32)
    for keys, *level in levels:
        at = np.searchsorted(hashes, keys)
        for total, count in zip(totals, level):
            np.add.at(total, at, np.asarray(count, np.uint32))
    return hashes, totals


def block_losses(texts: pa.ChunkedArray, totals: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed losses of each text of a block; ``totals`` has a row for each model, in the order of ``block_counts``.

    What has an entry for each word is held for some texts at a time, but for the words' places in ``totals``.
    """
    keys = np.sort(count_grams(texts, np.zeros(len(texts), np.int64))[0])
    numbers, found, places = _block_words(texts, bits)[1], [], []
    while numbers:
        distinct, place = np.unique(numbers.pop(0), return_inverse=True)
        found.append(distinct)
        places.append(place.astype(np.int32))
    of_bytes = _hashed_bytes(keys, bits)
    hashes = _distinct([of_bytes, *found])
    of_bytes, *at = (np.searchsorted(hashes, k) for k in (of_bytes, *found))
    del hashes, found
    longest = keys[slice(*np.searchsorted(keys, (ORDER << _SIZE, ORDER + 1 << _SIZE)))] & ((1 << _SIZE) - 1)
    losses = token_losses(longest, keys, totals[:, of_bytes])
    sums, end = [np.zeros((len(totals), 0))], 0
    for _, batch in _batches(texts):
        byte = pc.index_in(pa.array(grams_of(batch)), value_set=pa.array(longest)).to_numpy()
        starts, begins, _ = word_grams(batch)
        start, end = end, end + len(starts)
        own, first = [a[place[start:end]] for a, place in zip(at, places)], np.flatnonzero(begins)
        for_each = []
        for total, loss in zip(totals, losses):
            each = word_losses(np.add.reduceat(loss[byte], starts), [np.full(len(starts), total[0]), *(total[place] for place in own)])
            each[first] = 0  # the place before the text is no token
            for_each.append(np.add.reduceat(each, first))
        sums.append(np.stack(for_each))
    return tuple(np.concatenate(sums, 1))


_SENT = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("size", pa.int64()), ("grams", pa.binary()), ("n", pa.binary()), ("n_trusted", pa.binary())])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by the place of their bytes."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, size).T).view("<u8").ravel()


def _rows(table: pa.Table, *columns: str) -> Iterator[list[np.ndarray]]:
    """The packed columns of a table, row by row."""
    return ([unpack(r[c], r["size"]) for c in columns] for r in table.select(["size", *columns]).to_pylist())


def gathered(answers: pa.Table) -> np.ndarray:
    """A block's totals from all shards: a row for trusted texts, and one for all texts."""
    totals, end = np.zeros((2, pc.sum(answers["size"]).as_py() or 0)), 0
    for both in _rows(answers.sort_by("shard"), "n_trusted", "n"):
        start, end = end, end + len(both[0])
        totals[:, start:end] = both
    return totals


def shard_totals(table: pa.Table) -> pa.Table:
    """Adds up what the blocks sent to a shard, and answers each block in its own order."""
    sent = [(np.cumsum(steps, dtype=np.uint64), n, of_trusted) for steps, n, of_trusted in _rows(table, "grams", "n", "n_trusted")]
    found, place = np.unique(np.concatenate([s[0] for s in sent]), return_inverse=True)
    ends = np.cumsum([len(s[0]) for s in sent])[:-1]
    out = table.drop_columns(["grams"])
    for i, name in ((1, "n"), (2, "n_trusted")):
        totals = np.bincount(place, np.concatenate([s[i] for s in sent]), len(found))[place]
        out = out.set_column(out.schema.get_field_index(name), name, pa.array(map(pack, np.split(totals, ends)), pa.binary()))
    return out


def cross_entropy_difference(docs: DataFrame, trusted: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Losses per token of every document under models of trusted texts and of all texts.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of
    trusted texts. Returns one row per document: ``doc_id``, ``n_tokens``,
    ``target_loss`` and ``background_loss`` in bits per token, a byte. The lower the
    first loss is against the second, the closer the text is to trusted ones.
    Null and empty texts have no tokens and null losses; a null id is never
    trusted; repeated rows all count and are all returned. Without trusted texts
    their model is uniform.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, bits = size // block_bytes + 1, hash_bits(size)
    # Rows without an id are dealt by their text.
    block = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)).alias("block")
    texts = texts.select("doc_id", "text", block)
    known = trusted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    known = known.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(None).cast("string")), F.lit(blocks)).alias("block"))

    def send(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        is_trusted = np.array(pc.is_in(left["doc_id"], value_set=right["doc_id"].combine_chunks()), np.int64)
        hashes, counts = block_counts(left["text"], is_trusted, bits)
        shard = (hashes >> np.uint64(bits - 32)).astype(np.int64) * blocks >> 32
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=blocks))
        rows = [
            {"block": key[0].as_py(), "shard": int(shard[a]), "size": b - a, "grams": pack(np.diff(hashes[a:b], prepend=np.uint64(0)))}
            | {name: pack(c[a:b]) for name, c in zip(("n", "n_trusted"), counts)}
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
        ]
        return pa.Table.from_pylist(rows, _SENT)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        sums = block_losses(left["text"], gathered(right), bits)
        lengths = pc.binary_length(left["text"]).to_numpy().astype(np.int64)
        near, far = (pa.array(s / np.maximum(lengths, 1), mask=lengths == 0) for s in sums)
        return pa.table({"doc_id": left["doc_id"], "n_tokens": lengths, "target_loss": near, "background_loss": far})

    sent = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(send, "block long, shard long, size long, grams binary, n binary, n_trusted binary")
    totals = sent.groupBy("shard").applyInArrow(shard_totals, "block long, shard long, size long, n binary, n_trusted binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(totals.groupBy("block"))
    return scored.applyInArrow(score, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double")


def domain_report(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to text labelled good than to the corpus at large."""
    trusted = open_table(spark, root, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    losses = cross_entropy_difference(open_table(spark, root, "documents"), trusted)
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
