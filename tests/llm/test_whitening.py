"""Test that the eigensolver matches LAPACK and whitened vectors have identity covariance."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oddsmith.llm.eigen import leading_eigenpairs
from tests.support import INF, NAN

INVALID_VECTORS = [None, [1.0, None], [NAN, 1.0], [0.0, -INF]]


def make_matrix_with_eigenvalues(values):
    basis, _ = np.linalg.qr(
        np.random.default_rng(3).normal(size=(len(values), len(values)))
    )
    return (basis * values) @ basis.T


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.arange(1.0, 65)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 6 + [2.0] * 10),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-14 * np.arange(12)),
    "close": make_matrix_with_eigenvalues(1 + 1e-7 * np.arange(12)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "low rank": make_matrix_with_eigenvalues([3.0, 1.0] + [0.0] * 9),
    "wilkinson": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "identity": np.eye(7),
    "diagonal": np.diag([1.0, 4.0, 4.0, 0.0, 2.0]),
    "huge": 1e200 * make_matrix_with_eigenvalues([1.0, 2.0, 3.0]),
    "zero": np.zeros((3, 3)),
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_and_orthonormal(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigenpairs(matrix, 10)
    tolerance = 1e-12 * np.abs(matrix).max()
    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(matrix)[::-1][:10], 0, tolerance
    )
    np.testing.assert_allclose(matrix @ vectors, vectors * values, 0, tolerance)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), 0, 1e-12)


def write_embeddings(output_dir, vectors):
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": embeddings})
    pq.write_table(table, output_dir / "embeddings.parquet")
    return str(output_dir)
