"""Small invented documents, among them the odd rows every operator must take."""

import random

import pytest

LETTERS = "abcdefgh"


def invented_words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice(LETTERS) for _ in range(r.randint(2, 7))) for _ in range(n)]


def invented_text(seed: int, n: int) -> str:
    return " ".join(invented_words(seed, n))


# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, score string, row string, spans string, set_id string, block string, n_chars long"


@pytest.fixture(scope="session")
def odd_rows():
    base = invented_text(1, 120)
    texts = [
        (1, base),
        (2, base),
        (3, base.replace(" ", "  ") + " tail"),
        (4, None),
        (5, ""),
        (6, invented_text(2, 40_000)),
        (7, "one"),
        (7, "one"),
        (None, invented_text(3, 50)),
        (9, "Été \U0001f600 " * 60),
        (10, "ab " * 400),
    ]
    return [(i, t, "x", None, "y", "z", "b", len(t or "")) for i, t in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
