import math
import random

import numpy as np

from matchlake.llm.whitening import on_grid, whiten


def _embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.select("vec_id", on_grid("embedding").alias("x")).repartition(4)


def _rows(n, size, seed):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(size, size))
    return [(i, [float(c) for c in v]) for i, v in enumerate(rng.normal(size=(n, size)) @ spread)]


def _expected(rows, by_copies=False):
    """Exact sums with Python's integers, eigenvectors from one local covariance."""
    grid = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for i, v in rows}
    fit = sorted(grid.values()) if by_copies else sorted(set(grid.values()))
    n, total = len(fit), [sum(c) for c in zip(*fit)]
    deviation = {i: sum((n * a - b) ** 2 for a, b in zip(v, total)) for i, v in grid.items()}
    matrix = np.array(fit, dtype=float) - np.array(total) / n
    values, axes = np.linalg.eigh(matrix.T @ matrix / n)
    order = np.argsort(-values)
    centred = {i: np.array(v, dtype=float) - np.array(total) / n for i, v in grid.items()}
    return n, deviation, {i: c @ axes[:, order] / np.sqrt(values[order]) for i, c in centred.items()}, values[order] / values.sum()


def _compare(spark, rows, size, by_copies=False):
    n, deviation, whitened, explained = _expected(rows, by_copies)
    got = whiten(_embeddings(spark, rows), components=16, by_copies=by_copies).collect()
    assert len(got) == len(rows) * min(16, size)
    sign = {}
    for r in got:
        want = whitened[r.vec_id][r.component - 1]
        if abs(want) > 0.1:
            sign.setdefault(r.component, np.sign(want * r.whitened))
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert math.isclose(r.whitened * sign[r.component], whitened[r.vec_id][r.component - 1], abs_tol=1e-6)
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_equal_to_one_local_covariance(spark):
    _compare(spark, _rows(300, 20, 1), 20)


def test_copies_count_once_or_each(spark):
    rows = _rows(60, 5, 2)
    rows += [(100 + i, rows[0][1]) for i in range(90)] + [(300 + i, rows[i][1]) for i in range(20)]
    random.Random(1).shuffle(rows)
    _compare(spark, rows, 5)
    _compare(spark, rows, 5, by_copies=True)


def test_odd_rows(spark):
    rows = _rows(50, 4, 3)
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan"), 1.0, 1.0, 1.0]),
           (903, [float("inf"), 0.0, 0.0, 0.0]), (904, []), (905, [1.0])]
    got = whiten(_embeddings(spark, rows + odd)).collect()
    assert {r.vec_id for r in got} == set(range(50)) and len(got) == 200
    assert whiten(_embeddings(spark, [])).count() == 0
    assert whiten(_embeddings(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    # Points on a line have one component with variance.
    line = [(i, [i / 4, i / 2, 0.0]) for i in range(9)]
    assert {r.component for r in whiten(_embeddings(spark, line)).collect()} == {1}
