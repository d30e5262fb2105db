"""Fill-in-the-middle examples, made by rotating parts of a text in place.

A text is cut at two line ends into prefix, middle and suffix. A marker goes in
front of each part, and one rotation, made of three reversals, brings the parts
into the order in which a model shall read them. The same rotation the other way
round gives the text back, so the output alone restores the input exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SEED = 7
RATE, SUFFIX_FIRST = 100, 50  # per cent of texts changed, and of those that begin with the suffix

EXAMPLE = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_EXAMPLE = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    buffer[start:end] = buffer[start:end][::-1]


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end`` in place."""
    _reverse(buffer, start, cut)
    _reverse(buffer, cut, end)
    _reverse(buffer, start, end)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; an empty text has no lines."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def _chars(part: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))


def transform(text: bytes, draws: tuple[int, int, int, int], rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> dict:
    """One example; ``draws`` choose the two cuts, whether to change the text, and the order of its parts."""
    ends = line_ends(text)
    n = len(ends)
    if not text or draws[2] % 100 >= rate or any(m in text for m in (PREFIX, MIDDLE, SUFFIX)):
        return {"n": n, "form": "plain", "output": text}
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    buffer = bytearray(text)
    for at, marker in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = marker
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return {"n": n, "form": form, "prefix_chars": _chars(text[:a]), "middle_chars": _chars(text[a:b]), "output": bytes(buffer)}


def restore(output: bytes, form: str) -> bytes:
    """The text that ``transform`` turned into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    # Rotating by the other block's length undoes a rotation.
    start, cut = (0, buffer.find(PREFIX)) if form == "spm" else (buffer.find(SUFFIX), buffer.find(MIDDLE))
    rotate(buffer, start, cut, len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(marker)
        del buffer[at : at + len(marker)]
    return bytes(buffer)


def fill_in_middle(text: Column, key: Column, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> Column:
    """Turn a text column into fill-in-the-middle examples.

    ``key`` names the row; its hash with ``seed`` makes all choices, so repeated
    rows give the same example and a rerun changes nothing. The result is a
    struct: ``n`` lines, ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``
    and ``middle_chars``, and ``output``. Texts that are null, empty or hold a
    marker stay plain, as do those beyond ``rate`` per cent; their character
    counts are null. A null key counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf(EXAMPLE)
    def examples(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            chosen = zip(*(x.to_pylist() for x in numbers))
            rows = [transform(t.as_py(), d, rate, suffix_first) for t, d in zip(texts.cast(pa.binary()), chosen)]
            yield pa.array(rows, _EXAMPLE)

    return examples(whole_text(text), *draws)


def restored(output: Column, form: Column) -> Column:
    """The original texts of examples, from their output and form alone."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            back = [restore(o.as_py(), f) for o, f in zip(outputs.cast(pa.binary()), forms.to_pylist())]
            yield pa.array(back, pa.binary()).cast(pa.string())

    return texts(output, form)


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, parts, and digests of output and restored text."""
    docs = open_table(spark, root, "documents")
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("e")).select("doc_id", "e.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
