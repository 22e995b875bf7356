import math

import numpy as np
import pytest

from clinseg.llm.spectrum import count_above, leading_eigenpairs
from clinseg.llm.whitening import fit_whitening, whiten, whitened_embeddings


def test_counts_equal_those_of_all_eigenvalues():
    random = np.random.default_rng(1)
    for _ in range(300):
        size = random.integers(1, 9)
        matrix = random.integers(-3, 4, (size, size)).astype(float)
        matrix += matrix.T
        for shift in (-2.5, 0.1, 0.7, 3.3):
            assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.mark.parametrize("values", [[9, 4, 2, 1, 0.5], [5, 5, 5, 3, 3, 1], [1e6, 1, 1e-2, 1e-3], [2, 1, 0, 0, 0], [3, 3 - 1e-9, 1, 1, 1, 1]])
def test_pairs_are_those_of_the_matrix(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenpairs(matrix, 4)
    wanted = [x for x in values if x > 0][:4]
    assert found == pytest.approx(wanted, rel=1e-9, abs=1e-14 * values[0] * 50)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(wanted)), abs=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values[0] * 50


def plainly(vectors, components=4):
    """Python integers for the sums and a whole eigenvalue decomposition."""
    steps = [tuple(math.floor(256 * float(c)) for c in x) for x in vectors]
    distinct = sorted(set(steps))
    n, sums = len(distinct), [sum(x) for x in zip(*distinct, strict=True)]
    centred = lambda x: np.array([float(n * c - s) / n for c, s in zip(x, sums, strict=True)])
    middle = np.array([centred(x) for x in distinct])
    values, axes = np.linalg.eigh(middle.T @ middle / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, [sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True)) for x in steps], [np.abs(centred(x) @ axes / np.sqrt(values)) for x in steps], values


def test_embeddings_equal_a_plain_version(spark, sf):
    rows = spark.read.parquet(f"{sf}/embeddings.parquet").select("vec_id", "embedding").collect()
    n, deviations, whitened, values = plainly([x.embedding for x in rows])
    found = {(x.vec_id, x.component): x for x in whitened_embeddings(spark, sf).collect()}
    assert len(found) == 4 * len(rows)
    for row, deviation, numbers in zip(rows, deviations, whitened, strict=True):
        for i, number in enumerate(numbers):
            got = found[row.vec_id, i + 1]
            assert (got.n, got.deviation) == (n, deviation)
            assert abs(got.whitened) == pytest.approx(number, abs=1e-9)
            assert got.identity_error < 1e-9
    assert [found[rows[0].vec_id, i].explained for i in (1, 2, 3, 4)] == sorted((found[rows[0].vec_id, i].explained for i in (1, 2, 3, 4)), reverse=True)


def test_odd_vectors(spark):
    nan, infinite = float("nan"), float("inf")
    good = [[1.0, 2.0], [1.0, 2.0], [1.001, 2.0], [0.0, -0.001], [3.0, 1.0]]
    odd = [None, [], [1.0, None], [nan, 1.0], [1.0, -infinite], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(None if i == 3 else i, x, "old") for i, x in enumerate(good + odd)], "vec_id long, embedding array<double>, whitened string")
    fitted = fit_whitening(table, "embedding")
    n, deviations, whitened, _ = plainly(good, 2)
    assert fitted.n == n == 3  # two of the good vectors are in the same steps as the first
    found = whiten(table, "embedding", fitted).collect()
    assert sorted(x.deviation for x in found) == sorted(deviations)
    assert sorted(abs(x.whitened[0]) for x in found) == pytest.approx(sorted(x[0] for x in whitened))


def test_nothing_to_vary(spark):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([], schema), "embedding") is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert [x.whitened for x in whiten(same, "embedding", fit_whitening(same, "embedding")).collect()] == [[], []]


def test_huge_numbers(spark):
    table = spark.createDataFrame([(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [0.0, 3.0])], "vec_id long, embedding array<double>")
    found = whiten(table, "embedding", fit_whitening(table, "embedding")).collect()
    assert [x.deviation is None for x in sorted(found)] == [True, True, False]
