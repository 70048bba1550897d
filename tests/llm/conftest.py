"""Made-up documents for the tests of the training-text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_words long, size long, score double, component string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts with copies, near copies, shared passages, nulls, empty and very long ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgé'", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, base = prose(45), prose(120).split()
    rows = [prose(draw.randint(1, 150)) for _ in range(60)]
    rows += [f"{prose(30)}\n{passage}\t{prose(20)}" for _ in range(6)]
    for _ in range(25):
        near = list(base)
        for _ in range(draw.randint(1, 9)):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        rows.append(" ".join(near))
    rows += [None, "", "   ", "\n", "one", "one two", "ONE two", prose(9000), "x" * 900, " a \n \n b  c   d ", *rows[:5], *rows[:3]]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, 3.0, "c") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
