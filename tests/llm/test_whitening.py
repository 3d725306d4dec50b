"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from runledger.llm.whitening import fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, vector int"


def turned(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("matrix", [
    turned(range(1, 41)), turned([5.0] * 6 + [3.0] * 10 + [0.1] * 20), turned([1e9, 1e9 + 1, 7, 1e-9, 0]),
    np.eye(12), np.diag(np.arange(20.0)), np.zeros((3, 3)), np.array([[2.0]]), np.array([[2.0, 1.0], [1.0, 2.0]])])
def test_eigenvectors(matrix):
    k = min(16, len(matrix))
    values, vectors = leading_eigenvectors(matrix, k)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:k]).max() <= 1e-13 * scale * len(matrix)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-12 * scale * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-12


def test_whitened_vectors(spark):
    data = np.random.default_rng(3).standard_normal((400, 6)).astype("f4") @ np.diag([9, 7, 4, 2, 1, 0.5]).astype("f4")
    data += np.float32(100)
    bad = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, row.tolist(), "x", 1) for k, row in enumerate(data)] + [(7, data[7].tolist(), "x", 1)] * 50
    rows += [(1000 + k, row, "x", 1) for k, row in enumerate(bad)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(6)
    model = fit_whitening(vectors, components=4)
    assert model.count == 400 and model.identity_error < 1e-9
    centred = data.astype("f8") - data.astype("f8").mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = whiten(vectors, model).select("vec_id", "whitened", "vector").collect()
    assert len(found) == 450 and {row.vector for row in found} == {1}
    by_id = {row.vec_id: row.whitened for row in found}
    signs = np.sign(np.sum(expected * np.array([by_id[k] for k in range(400)]), axis=0))
    for row in found:
        assert np.abs(np.array(row.whitened) * signs - expected[row.vec_id]).max() < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1)] * 3])
def test_nothing_varies(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(vectors)
    assert len(model.components) == 0
    assert [row.whitened for row in whiten(vectors, model).collect()] == [[] for row in rows if row[1]]
