"""Small made-up documents with the cases that operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, key string, start long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéü", k=rng.randint(2, 7))) for _ in range(300)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    shared = words(40)
    base = words(120)
    texts: list[str | None] = [None, "", " \t\n", "...", "one", "Two words", "a b c d e", " ".join(base), " ".join(base),
                               " ".join([*base[:60], "changed", *base[61:]]), " ".join(words(30_000)), "x " * 400, "y" * 900]
    texts += [" ".join([*words(rng.randint(5, 60)), *shared[rng.randint(0, 10):rng.randint(20, 40)], *words(9)])
              for _ in range(40)]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """Texts under shuffled ids, with extra columns whose names operators use themselves."""
    ids = random.Random(3).sample(range(1000), len(made_up_texts()))
    rows = [(i, t, "xx", None, len(t or ""), 1, "k", None) for i, t in zip(ids, made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
