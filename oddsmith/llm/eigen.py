"""Compute the leading eigenpairs of a symmetric matrix by tridiagonal reduction.

Uses Householder reflections for the reduction, Sturm sequence bisection for the eigenvalues, and
inverse iteration for the eigenvectors (Golub and Van Loan, *Matrix Computations*, ch. 8).
Only the reduction is cubic in the dimension; the rest scales with the number of pairs requested.
"""

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
# Inverse iteration yields orthogonal vectors only if their eigenvalues differ by more than this
# fraction of the matrix norm. Closer eigenvalues are treated as a cluster.
CLUSTER_GAP = 1e-3
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as its `diagonal` and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), an upper bound on the eigenvalues."""
        off_diag = np.pad(np.abs(self.beside), 1)
        return float((np.abs(self.diagonal) + off_diag[:-1] + off_diag[1:]).max())

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product."""
        upper = self.beside * vector[1:]
        lower = self.beside * vector[:-1]
        return self.diagonal * vector + np.pad(upper, (0, 1)) + np.pad(lower, (1, 0))

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the shifted matrix's negative pivots."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diag_entry, off_diag_sq in zip(
            self.diagonal, np.pad(self.beside**2, (1, 0))
        ):
            pivots = diag_entry - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
            counts += pivots < 0
        return counts

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted linear system with partial pivoting. It may be nearly singular."""
        n, min_pivot = len(rhs), EPSILON * self.norm
        diagonal = self.diagonal - shift
        off_diag = np.append(self.beside, 0.0)
        # Each row stores its pivot, two superdiagonal entries and its right-hand side.
        upper = np.empty((n, 4))
        row = np.array([diagonal[0], off_diag[0], 0.0, rhs[0]])
        for i in range(n - 1):
            next_row = np.array(
                [off_diag[i], diagonal[i + 1], off_diag[i + 1], rhs[i + 1]]
            )
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper[i], reduced = row, next_row - row * (
                next_row[0] / row[0] if row[0] else 0.0
            )
            row = np.array([reduced[1], reduced[2], 0.0, reduced[3]])
        upper[-1], solution = row, np.zeros(n + 2)
        for i in reversed(range(n)):
            pivot, super1, super2, value = upper[i]
            pivot = np.copysign(max(abs(pivot), min_pivot), pivot)
            solution[i] = (
                value - super1 * solution[i + 1] - super2 * solution[i + 2]
            ) / pivot
        return solution[:n]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` largest eigenvalues, descending, and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(len(matrix), k)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    values = leading_eigenvalues(tridiagonal, k)
    vectors = eigenvectors(tridiagonal, values)
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return values * scale, vectors


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction.

    Each vector covers only the trailing coordinates; its reflection leaves the others unchanged.
    """
    work, reflectors = matrix.astype(float), []
    for i in range(len(work) - 2):
        column = work[i + 1 :, i]
        submatrix = work[i + 1 :, i + 1 :]
        if np.linalg.norm(column[1:]) < EPSILON**2:
            continue
        # Choose the sign opposite to the first entry to avoid catastrophic cancellation.
        alpha = -np.copysign(np.linalg.norm(column), column[0])
        reflector = column.copy()
        reflector[0] -= alpha
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update = 2 * (update - (reflector @ update) * reflector)
        submatrix -= np.column_stack([reflector, update]) @ np.stack(
            [update, reflector]
        )
        column[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def leading_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Find the `k` largest eigenvalues, in descending order, by vectorized bisection."""
    target_ranks = len(matrix.diagonal) - 1 - np.arange(k)
    low = np.full(k, -2 * matrix.norm)
    high = np.full(k, 2 * matrix.norm)
    # Iterate beyond the mantissa bit count to resolve eigenvalues much smaller than the norm.
    for _ in range(np.finfo(float).nmant + 12):
        middle = (low + high) / 2
        is_above = matrix.count_below(middle) > target_ranks
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def eigenvectors(matrix: Tridiagonal, values: np.ndarray) -> np.ndarray:
    """Compute orthonormal eigenvectors for descending, possibly repeated, eigenvalues."""
    n = len(matrix.diagonal)
    vectors = np.random.default_rng(0).standard_normal((n, len(values)))
    cluster_start = 0
    for j, eigenvalue in enumerate(values):
        if j and values[j - 1] - eigenvalue > CLUSTER_GAP * matrix.norm:
            cluster_start = j
        vectors[:, j] = _run_inverse_iteration(
            matrix, eigenvalue, vectors[:, j], vectors[:, cluster_start:j]
        )
    return vectors


def _run_inverse_iteration(
    matrix: Tridiagonal,
    eigenvalue: float,
    vector: np.ndarray,
    cluster_basis: np.ndarray,
) -> np.ndarray:
    """Run inverse iteration, orthogonalizing against `cluster_basis` at each step.

    Stops once the residual is within tolerance for two consecutive iterations.
    """
    roundoff = EPSILON * matrix.norm
    # Perturb the shift so that all directions of a repeated eigenvalue are amplified equally.
    shift = eigenvalue + 8 * roundoff
    was_accurate = False
    for _ in range(MAX_ITERATIONS):
        vector = matrix.solve(shift, vector)
        # The second Gram-Schmidt pass removes cluster components left by rounding error.
        for _ in range(2):
            vector = vector - cluster_basis @ (cluster_basis.T @ vector)
            vector /= np.linalg.norm(vector)
        residual = np.linalg.norm(matrix.times(vector) - eigenvalue * vector)
        is_accurate = residual <= 100 * len(vector) * roundoff
        if is_accurate and was_accurate:
            return vector
        was_accurate = is_accurate
    raise ArithmeticError(
        f"Inverse iteration did not converge in {MAX_ITERATIONS} steps"
    )
