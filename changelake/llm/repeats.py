"""Removal of long byte strings that occur more than once in a corpus.

Every string of the given length has a least n-gram hash, and equal strings have
the same one. Runs of neighbouring strings with one such anchor travel as a
segment to the shard of that anchor, so all copies of a string meet. A shard
sorts the suffixes of its segments, cut off at the given length, and groups those
that are equal so far. No array of longest previous factors is computed: whether
a string of that length occurs elsewhere is all that decides what is removed, and
its group tells that without the lengths of longer matches.

Copies collapse early: a task sends a segment once, however often it saw it, and
strings whose anchor occurs once are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text
from .shingles import mixed

LENGTH = 200
_GRAM = 16
_CHUNK = 1 << 20  # bytes hashed at a time
_HELD = 1 << 25  # bytes of text whose segments a task collapses before it sends them
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _eights(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy."""
    return np.ndarray(len(data) - 7, kind, data, strides=(1,))


def anchors(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The least hash of any 16 bytes inside each string of ``length`` bytes, by start."""
    eights = _eights(data, "<u8")
    least = mixed(eights[:-8] * _A + eights[8:] * _B)
    width, done = length - _GRAM + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(text, start, end, anchor)`` of each run of strings with one anchor."""
    sizes = np.array([len(t) for t in texts])
    if sizes.sum() < length:
        return
    least = anchors(np.frombuffer(b"".join(texts), np.uint8), length)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    cuts = np.unique(np.concatenate([change, starts, np.maximum(starts, ends - length + 1)]))
    cuts = cuts[cuts < len(least)]
    text = np.searchsorted(ends, cuts, side="right")
    last = np.append(cuts[1:], len(least)) - 1 + length
    own = last <= ends[text]  # strings that reach into the next text are none
    yield from zip(text[own].tolist(), (cuts - starts[text])[own].tolist(), (last - starts[text])[own].tolist(), least[cuts][own].tolist())


def earlier_matches(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``length`` bytes also start earlier, and where.

    ``ends`` are the ends of the texts that ``data`` strings together; no match
    reaches beyond one. Suffixes are ranked by 8 bytes, then by twice as many
    each round; a position drops out once no other has its rank. Suffixes that
    are equal over ``length`` bytes stay in order of position, so the one before
    each in its group is an earlier match.
    """
    none = np.zeros(0, np.int64)
    if len(data) < max(length, 8):
        return none, none
    rank = np.empty(len(data), np.int64)
    alive, key, known = np.arange(len(data) - 7), _eights(data, ">u8").astype(np.uint64), 8
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        group = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        shared = np.bincount(group)[group] > 1
        alive, group = alive[order][shared], group[shared]
        if known == length or not len(alive):
            break
        rank[:] = -1
        rank[alive] = group
        step = min(known, length - known)
        alive = np.sort(alive)
        alive = alive[alive + step < len(data)]
        alive = alive[rank[alive + step] >= 0]
        if not len(alive):
            return none, none
        key = rank[alive] * len(data) + rank[alive + step]
        known += step
    inside = alive + length <= ends[np.searchsorted(ends, alive, side="right")]
    alive, group = alive[inside], group[inside]
    match = group[1:] == group[:-1]
    return alive[1:][match], alive[:-1][match]


def _repeats_inside(segment: bytes, length: int) -> bool:
    """Whether a string may occur twice in one segment, which then has a period.

    With a single 16-byte anchor a segment is shorter than twice the string; a
    period shows in the 16 bytes where the last string starts.
    """
    last = len(segment) - length
    return last > length - _GRAM or segment.find(segment[last : last + _GRAM]) < last


_SEND = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("rows", "starts", "sizes", "anchors", "content"))])
_SPANS = "row bigint, spans binary"


def _packed_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Spans of each row, merged, as bytes of start and end pairs."""
    order = np.lexsort((starts, rows))
    rows, pairs = rows[order], np.column_stack([starts, ends])[order]
    for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
        if len(part):
            yield int(rows[part[0]]), merged_spans(pairs[part]).tobytes()


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlaps; touching ones become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def _sent(docs: DataFrame, shards: int, length: int) -> DataFrame:
    """Segments by shard of their anchor, and spans that a task already knows to repeat by shard of their row."""

    def flush(seen: dict, known: list) -> Iterator[pa.RecordBatch]:
        to = [([], [], [], [], []) for _ in range(shards)]
        for content, (row, start, anchor, once) in seen.items():
            size = -len(content) if _repeats_inside(content, length) else len(content)
            for column, value in zip(to[anchor % shards], (row if once else 0, start if once else -1, size, anchor, content)):
                column.append(value)
        columns = [[] for _ in _SEND]
        for shard, (rows, starts, sizes, least, content) in enumerate(to):
            if rows:
                packed = pa.compress(b"".join(content), "zstd", asbytes=True)
                kinds = zip((rows, starts, sizes, least), (np.int64, np.int64, np.int64, np.uint64))
                for column, value in zip(columns, (shard, *(np.array(v, k).tobytes() for v, k in kinds), packed)):
                    column.append(value)
        if known:
            rows, starts, ends = np.array(known, np.int64).T
            by_shard = {}
            for row, spans in _packed_spans(rows, starts, ends):
                by_shard.setdefault(row % shards, []).append((row, spans))
            for shard, found in by_shard.items():
                sizes = np.array([len(s) for _, s in found], np.int64)
                values = (shard, np.array([r for r, _ in found], np.int64).tobytes(), b"".join(s for _, s in found), sizes.tobytes(), None, None)
                for column, value in zip(columns, values):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SEND)], schema=_SEND)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known, held = {}, [], 0
        for batch in batches:
            rows, texts, at = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), 0
            while at < len(rows):
                own, size, first = [], 0, at
                while at < len(rows) and size < _CHUNK:
                    own.append(texts[at].as_py())
                    size += len(own[-1])
                    at += 1
                for text, start, end, anchor in _segments(own, length):
                    content, row = own[text][start:end], rows[first + text]
                    before = seen.get(content)
                    if before is None:
                        seen[content] = (row, start, anchor, True)
                        continue
                    if before[3]:
                        known.append((before[0], before[1], before[1] + len(content)))
                        seen[content] = (0, 0, anchor, False)
                    known.append((row, start, end))
                held += size
                if held > _HELD:
                    yield from flush(seen, known)
                    seen, known, held = {}, [], 0
        yield from flush(seen, known)

    schema = "shard int, rows binary, starts binary, sizes binary, anchors binary, content binary"
    return docs.mapInArrow(send, schema)


def _repeated_spans(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(segment, start, end)`` of all bytes covered by strings that occur twice in a list of segments."""
    # Equal segments from several tasks are sorted once and repeat as a whole.
    distinct: dict[bytes, int] = {}
    which = np.fromiter((distinct.setdefault(s, len(distinct)) for s in segments), np.int64, len(segments))
    copied = np.flatnonzero(np.bincount(which)[which] > 1)
    sizes = np.array([len(s) for s in distinct])
    ends = np.cumsum(sizes)
    at = np.unique(np.concatenate(earlier_matches(np.frombuffer(b"".join(distinct), np.uint8), ends, length)))
    owner = np.searchsorted(ends, at, side="right")
    spans = merged_spans(np.column_stack([at, at + length]) + owner[:, None]) if len(at) else np.zeros((0, 2), np.int64)  # a gap after each text
    content = np.searchsorted(ends + np.arange(1, len(ends) + 1), spans[:, 0], side="right")
    spans = spans - (ends - sizes + np.arange(len(ends)))[content][:, None]
    single = np.full(len(distinct), -1)
    single[which] = np.arange(len(segments))
    single[which[copied]] = -1
    own = single[content] >= 0
    return (
        np.concatenate([copied, single[content[own]]]),
        np.concatenate([np.zeros(len(copied), np.int64), spans[own, 0]]),
        np.concatenate([sizes[which[copied]], spans[own, 1]]),
    )


def _shard_spans(table: pa.Table, length: int) -> Iterator[tuple[int, bytes]]:
    """Repeated spans of the rows whose segments met in a shard."""
    meta, contents = [], []
    for record in table.to_batches(max_chunksize=1):
        rows, starts, sizes, least, content = (record[k][0].as_py() for k in _SEND.names[1:])
        sizes = np.frombuffer(sizes, np.int64)
        inside, sizes = sizes < 0, np.abs(sizes)
        ends = np.cumsum(sizes)
        if content is None:  # spans already known to repeat
            yield from ((row, starts[b - n : b]) for row, n, b in zip(np.frombuffer(rows, np.int64).tolist(), sizes, ends))
            continue
        where = np.column_stack([np.full(len(sizes), len(contents)), ends - sizes, ends, inside])
        meta.append((np.frombuffer(rows, np.int64), np.frombuffer(starts, np.int64), np.frombuffer(least, np.uint64), where))
        contents.append(content)
    if not contents:
        return
    rows, starts, least, where = map(np.concatenate, zip(*meta))
    _, anchor, met = np.unique(least, return_inverse=True, return_counts=True)
    kept = np.flatnonzero((met[anchor] > 1) | (where[:, 3] == 1))
    segments = np.empty(len(rows), object)
    for i, content in enumerate(contents):
        own = kept[where[kept, 0] == i]
        if len(own):
            data = pa.decompress(content, int(where[where[:, 0] == i, 2].max()), "zstd", asbytes=True)
            for k in own.tolist():
                segments[k] = data[where[k, 1] : where[k, 2]]
    # Anchors are independent, so a few at a time bound the memory of the sort.
    kept = kept[np.argsort(anchor[kept], kind="stable")]
    filled = np.cumsum(where[kept, 2] - where[kept, 1]) // _CHUNK
    first = np.concatenate([[True], anchor[kept][1:] != anchor[kept][:-1]])[: len(kept)]
    batch = np.maximum.accumulate(np.where(first, filled, 0))
    for part in np.split(kept, np.flatnonzero(np.diff(batch)) + 1):
        if len(part):
            segment, a, b = _repeated_spans(segments[part].tolist(), length)
            own = part[segment]
            asked = starts[own] >= 0  # others stand for copies that their task has marked
            own, a, b = own[asked], a[asked], b[asked]
            yield from _packed_spans(rows[own], starts[own] + a, starts[own] + b)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where each text is covered by byte strings that also start elsewhere.

    ``docs`` has ``row``, a number for each distinct text, and ``text``. Returns
    ``row`` and ``spans``, a list of packed start and end bytes, for rows with any.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _HELD * 2)

    def find(table: pa.Table) -> pa.Table:
        rows, spans = zip(*found) if (found := list(_shard_spans(table, length))) else ((), ())
        return pa.table({"row": pa.array(rows, pa.int64()), "spans": pa.array(spans, pa.binary())})

    found = _sent(docs.select("row", "text"), shards, length).groupBy("shard").applyInArrow(find, _SPANS)
    return found.groupBy("row").agg(F.collect_list("spans").alias("spans"))


def without_spans(text: bytes, spans: list[bytes] | None) -> tuple[bytes, np.ndarray]:
    """The text without the spans, and the spans merged."""
    if not spans:
        return text, np.zeros((0, 2), np.int64)
    merged = merged_spans(np.frombuffer(b"".join(spans), np.int64).reshape(-1, 2))
    edges = [0, *merged.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that a string found elsewhere covers.

    All copies go, the first one too. Returns ``doc_id``, ``kept`` (the bytes
    left, which may cut a character) and ``removed`` (start and end bytes of each
    maximal run). A null text is empty; shorter texts than ``length`` bytes stay
    whole; repeated rows are copies of each other.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", whole_text()).alias("row"), whole_text().alias("text"))

    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for texts, spans in batches:
            done = [without_spans(t.as_py(), s.as_py()) for t, s in zip(texts.cast(pa.binary()), spans)]
            removed = [[{"start": a, "end": b} for a, b in m.tolist()] for _, m in done]
            yield pa.StructArray.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array(removed, span)], ["kept", "removed"])

    joined = rows.join(repeated_spans(rows, length), "row", "left")
    return joined.select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    size = lambda s: s["end"] - s["start"]
    removed = F.aggregate(F.transform("removed", size), F.lit(0).cast("long"), lambda a, b: a + b)
    return without_repeats(open_table(spark, root, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
