import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A source of made-up words."""
    rng = random.Random(5)
    pool = ["".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randint(2, 9))) for _ in range(4000)]
    return lambda n, seed: [random.Random(seed * 7919 + i).choice(pool) for i in range(n)]


@pytest.fixture
def documents(spark):
    """Builds a documents frame from (doc_id, text, source), with an extra column of a clashing name."""
    def build(rows):
        return spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], "doc_id long, text string, source string, size int")
    return build
