"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "vo", "ri", "dal", "en", "qu"]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list:
    """(doc_id, text): invented prose with copies, near copies, odd white space, nulls and repeated rows."""
    rng = random.Random(7)
    rows = [(i, words(rng, rng.choice([1, 3, 40, 200]))) for i in range(120)]
    rows += [(200 + i, rows[i % 7][1].replace(" ", "\n\t ")) for i in range(30)]
    long = words(rng, 600)
    rows += [(300 + i, long + f" {words(rng, 1)}") for i in range(12)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, " é ÀB́ \x1c x"), (404, words(rng, 20_000)), (None, "kalo"), (5, rows[5][1]),
             (5, rows[5][1]), (None, None), (405, "kalo")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
