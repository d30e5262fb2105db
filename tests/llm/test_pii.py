"""All personal data in these texts is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from changelake.llm.pii import KINDS, find_spans, fit_on_corpus, fit_span_classifier, personal_data, redact, redacted, strict_spans


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plainly(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_strict_spans_equal_the_plain_patterns():
    r = random.Random(3)
    for alphabet in ("a@.-", "1 .-+()", "12.", "1@a.b-+ ", "0123456789 -"):
        for _ in range(2_000):
            text = "".join(r.choice(alphabet) for _ in range(r.randint(0, 40)))
            assert strict_spans(text) == plainly(text), text


def test_other_spellings_are_added_and_numbers_left_alone():
    model = fit_span_classifier([], [])
    text = "call (212) 555-0142 or mail ann at example dot com, version 123-456"
    assert [text[a:b] for a, _, b, _ in find_spans(text, model)] == ["(212) 555-0142", "ann at example dot com"]
    swallowed = "phone +1 (212) 555-0142 10.0.0.1"
    assert "+1 (212) 555-0142" in [swallowed[a:b] for a, _, b, _ in find_spans(swallowed, model)]
    assert redact(text, find_spans(text, model)) == "call [PHONE] or mail [EMAIL], version 123-456"


def test_columns_take_odd_rows(spark, odd_docs, no_docs):
    mail = spark.createDataFrame([(20, "write to ann@example.com")], "doc_id long, text string")
    docs = odd_docs.unionByName(mail, allowMissingColumns=True)
    model = fit_on_corpus(docs)
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", personal_data(F.col("text"), model).alias("f")).collect()}
    assert [s["kind"] for s in found[20]] == [KINDS[0]] and not any(v for k, v in found.items() if k != 20)
    clean = {r["doc_id"]: r["t"] for r in docs.select("doc_id", redacted(F.col("text"), model).alias("t")).collect()}
    assert clean[20] == "write to [EMAIL]" and clean[4] is None and clean[5] == ""
    assert fit_on_corpus(no_docs).reliability
