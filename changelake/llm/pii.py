"""Personal data found by weak supervision.

Wide patterns propose candidate spans of four kinds. Three labelers vote on
each: a regex labeler (is the span well formed), a gazetteer labeler (known
domain endings, card issuers, area codes, address ranges) and a context labeler
(words before the span). Expectation-maximisation over the vote patterns of the
whole corpus estimates how reliable each labeler is, and the resulting soft
labels train the span classifier. Only counts of distinct patterns reach the
Spark driver; their number is fixed by the number of features.

Spans that match a strict definition are always reported; the classifier adds
spans written in other ways, such as national phone numbers and spelled-out
mail addresses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import open_table, whole_text

KINDS = ("email", "ip", "card", "phone")

# Strict definitions. Look-behinds and possessive repeats keep each linear in
# the text without changing what matches.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Everything but mail addresses lies inside runs of these characters.
_NUMERIC = re.compile(r"[0-9(+][0-9 ().+-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Other spellings, judged by the classifier.
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63} ?(?:\[at\]|\(at\)| at ) ?[A-Za-z0-9-]{1,63} ?(?:\[dot\]|\(dot\)| dot ) ?[A-Za-z]{2,10}\b"
)
_SPELLED_DOT = re.compile(r"[\[( ]dot[\]) ]")
_PLAIN_PHONE = re.compile(r"(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])")
_PLAIN_CARD = re.compile(r"(?<![\w+.-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w-])")

# Gazetteers: common domain endings; leading digits of card issuers.
ENDINGS = frozenset("com org net edu gov io info biz co de fr es it uk eu us ca au ch at nl be jp cn in br ru".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38")
# Context: words that announce each kind, and words that announce other numbers.
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|address)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|client|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|payment|debit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|ring|text)\b", re.I),
}
OTHER = re.compile(r"\b(?:version|isbn|issn|order|invoice|ticket|part|serial|id|no|price|total|page)\b[^\w]*\Z", re.I)
_CONTEXT = 40


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every span that meets a strict definition, in order.

    Per kind, matches are the leftmost ones that do not overlap; those that fail
    the check of the kind (parts up to 255, checksum, number of digits) drop out.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    for run in _NUMERIC.finditer(text):
        for m in _IP.finditer(text, *run.span()):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, *run.span()):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, *run.span()):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _other_spellings(text: str) -> Iterator[tuple[int, int, int]]:
    if _SPELLED_DOT.search(text):
        for m in _SPELLED_EMAIL.finditer(text):
            yield m.start(), 0, m.end()
    for run in _NUMERIC.finditer(text):
        for m in _PLAIN_CARD.finditer(text, run.start(), run.end() + 1):
            if _luhn(_NOT_DIGIT.sub("", m[0])):
                yield m.start(), 2, m.end()
        for m in _PLAIN_PHONE.finditer(text, run.start(), run.end() + 1):
            yield m.start(), 3, m.end()


def candidates(text: str) -> list[tuple[int, int, int, bool]]:
    """Strict spans and, where they do not overlap one, spans in other spellings.

    The latter include numbers that a strict match swallowed together with a
    neighbour and then dropped.
    """
    strict = strict_spans(text)
    starts, ends = [a for a, _, _ in strict], list(accumulate((b for _, _, b in strict), max))
    spans = [(a, k, b, True) for a, k, b in strict]
    for a, k, b in _other_spellings(text):
        before = bisect_left(starts, b)
        if not before or ends[before - 1] <= a:
            spans.append((a, k, b, False))
    return sorted(spans)


def votes(text: str, start: int, kind: int, end: int, strict: bool) -> tuple[int, int, int]:
    """Regex, gazetteer and context labelers: 1 for personal data, -1 against, 0 abstains."""
    span, name = text[start:end], KINDS[kind]
    digits = _NOT_DIGIT.sub("", span)
    if name == "email":
        regex, known = (1 if strict else 0), 1 if re.split(r"[\W_]+", span.lower())[-1] in ENDINGS else -1
    elif name == "ip":
        regex, known = 1, -1 if span.split(".")[0] in ("0", "127", "255") else 1
    elif name == "card":
        regex, known = 1, 1 if ISSUERS.match(digits) else -1
    else:
        local = digits[-10:]
        regex, known = (1 if strict or span[0] == "(" else 0), 1 if local[0] not in "01" and local[3:4] not in ("0", "1") else -1
    before = text[max(0, start - _CONTEXT) : start]
    return regex, known, -1 if OTHER.search(before) else 1 if CUES[name].search(before) else 0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model over labeler votes and span kind; ``accept`` is its threshold."""

    weights: tuple[float, ...]
    reliability: tuple[float, ...]
    accept: float = 0.5

    def score(self, cast: tuple[int, int, int], kind: int) -> float:
        return float(1 / (1 + np.exp(-(np.array(self.weights) @ _features(np.array([(*cast, kind)]))[0]))))


def _features(patterns: np.ndarray) -> np.ndarray:
    """Intercept, the votes for and against of each labeler, and the kind."""
    cast, kind = patterns[:, :3], patterns[:, 3]
    return np.column_stack([np.ones(len(patterns)), cast == 1, cast == -1, kind[:, None] == np.arange(len(KINDS))]).astype(float)


def fit_span_classifier(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> SpanClassifier:
    """Labeler reliabilities by expectation-maximisation, then a classifier on the soft labels.

    ``patterns`` holds distinct rows ``(regex, gazetteer, context, kind)`` and
    ``counts`` how often each occurs. Reliability is the chance that a vote is
    right; a weak prior of 0.8 holds where a labeler hardly votes, so an empty
    corpus gives that prior.
    """
    patterns, counts = np.asarray(patterns, float).reshape(-1, 4), np.asarray(counts, float)
    cast, right, prior = patterns[:, :3], np.full(3, 0.8), 0.5
    truth = np.full(len(cast), 0.5)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + cast @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-odds))
        agree = counts @ (truth[:, None] * (cast == 1) + (1 - truth)[:, None] * (cast == -1))
        right = np.clip((agree + 8) / (counts @ (cast != 0) + 10), 0.55, 0.99)
        prior = float(np.clip((counts @ truth + 5) / (counts.sum() + 10), 0.05, 0.95))
    x = _features(patterns)
    share, weights = counts / max(1.0, counts.sum()), np.zeros(x.shape[1])
    for _ in range(rounds):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (truth - p)) - 1e-3 * weights
        weights = weights + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return SpanClassifier(tuple(weights), tuple(right))


def fit_on_corpus(docs: DataFrame) -> SpanClassifier:
    """Fit on the vote patterns of all candidate spans of all documents."""

    @F.arrow_udf("array<string>")
    def patterns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for text in batch:
                t = text.as_py()
                found.append([",".join(map(str, (*votes(t, *c), c[1]))) for c in candidates(t)])
            yield pa.array(found, pa.list_(pa.string()))

    rows = docs.select(F.explode(patterns(whole_text())).alias("p")).groupBy("p").count().orderBy("p").collect()
    return fit_span_classifier(np.array([[int(v) for v in r["p"].split(",")] for r in rows]), np.array([r["count"] for r in rows]))


def find_spans(text: str, model: SpanClassifier) -> list[tuple[int, int, int, bool]]:
    """All spans of personal data: ``(start, kind, end, strict)`` in order."""
    return [
        (a, k, b, strict)
        for a, k, b, strict in candidates(text)
        if strict or model.score(votes(text, a, k, b, strict), k) >= model.accept
    ]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))


def personal_data(text: Column, model: SpanClassifier) -> Column:
    """Spans of personal data in a text column, by start and then kind.

    An array of ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``strict``; empty for null and empty texts.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [find_spans(t.as_py(), model) for t in batch]
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in r] for r in rows], _SPANS)

    return find(whole_text(text))


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    merged: list[list[int]] = []
    for start, kind, end, _ in spans:
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([start, kind, end])
    edges = [[0, 0, 0], *merged, [len(text), 0, len(text)]]
    return "".join(
        text[a[2] : b[0]] + (f"[{KINDS[b[1]].upper()}]" if b is not edges[-1] else "") for a, b in pairwise(edges)
    )


def redacted(text: Column, model: SpanClassifier) -> Column:
    """A text column with personal data replaced; null stays null."""

    @F.arrow_udf("string")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (t.as_py() for t in batch)
            yield pa.array([None if t is None else redact(t, find_spans(t, model)) for t in texts], pa.string())

    return replace(text)


def _digest(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: strict spans by kind with their digest, and all spans found."""
    docs = open_table(spark, root, "documents")
    spans = F.col("found")
    strict = F.filter(spans, lambda s: s["strict"])
    return docs.select("doc_id", personal_data(F.col("text"), fit_on_corpus(docs)).alias("found")).select(
        "doc_id",
        *(_count(strict, k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_digest(strict), 256).alias("base_sha256"),
        _digest(spans).alias("spans"),
    )
