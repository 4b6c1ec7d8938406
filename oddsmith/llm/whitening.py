"""PCA whitening for embeddings: centre, project onto the principal axes, scale to unit variance.

Each task reduces its vectors to a centred scatter matrix, and these are merged by tree aggregation.
Only the merged matrix is decomposed, and the resulting projection is broadcast. The vectors are
never shuffled.

A vector is *valid* unless it is null or contains a null, NaN or infinite entry. Shorter vectors are
zero-padded.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.batches import row_sizes, with_computed_columns
from oddsmith.llm.eigen import EPSILON, leading_eigenpairs
from oddsmith.operators.folding import fold_batches
from oddsmith.sources import files

# Caps the covariance matrix, and therefore the broadcast projection, at 128 MB.
MAX_DIMENSIONS = 4096
# Scatter matrices are large, so each task merges only a few.
FAN_IN = 8

# Vector count, mean, and scatter matrix (the sum of outer products of deviations from the mean).
Moments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` of `n` vectors, and their leading principal `axes` (columns) with `variances`."""

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def compute_covariance(
    df: DataFrame, column: str = "embedding"
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the valid vectors.

    Runs in a single scan. Each batch is centred on its own mean before multiplication, and batches
    are merged with the pairwise update of Chan, Golub and LeVeque (1983), so a large offset causes
    no loss of precision.
    """
    vectors = df.select(F.col(column).cast("array<double>"))
    moments = fold_batches(vectors, _batch_moments, _merge_moments, FAN_IN)
    n, mean, scatter = moments or (0, np.zeros(0), np.zeros((0, 0)))
    return n, mean, scatter / max(n, 1)


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to `n_components` principal components on all valid vectors, including duplicates.

    Zero-variance directions cannot be scaled to unit variance, so rank-deficient data yields fewer
    components, and empty input or a single vector yields none. Components with equal variance get
    arbitrary orthonormal axes. Each axis is oriented so its largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError("At least one component is needed")
    n, mean, covariance = compute_covariance(df, column)
    variances, axes = leading_eigenpairs(covariance, n_components)
    total_variance = float(np.trace(covariance))
    above_tolerance = variances > 10 * len(mean) * EPSILON * total_variance
    variances, axes = variances[above_tolerance], axes[:, above_tolerance]
    signs = np.array([np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T])
    return WhiteningModel(n, mean, axes * signs, variances, total_variance)


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` column: each vector projected onto the components, in standard deviations.

    Invalid vectors yield null. Entries beyond the model's dimensions are ignored. All rows are
    kept, an existing `whitened` column is replaced, and empty input gives empty output.
    """
    projection = model.mean, model.axes / np.sqrt(model.variances)
    broadcast_projection = df.sparkSession.sparkContext.broadcast(projection)

    def project_batch(vectors: pa.ListArray) -> tuple:
        mean, axes = broadcast_projection.value
        matrix, is_valid = _as_matrix(vectors, len(mean))
        whitened = (matrix[:, : len(mean)] - mean) @ axes
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * axes.shape[1]
        return (
            pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            ),
        )

    vectors = F.col(column).cast("array<double>")
    return with_computed_columns(df, vectors, project_batch, "whitened array<double>")


def compute_whitening_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on other data.
    """
    _, _, covariance = compute_covariance(
        whiten(df.select(column), model, column), "whitened"
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model as a JSON file."""
    payload = {
        field.name: np.asarray(getattr(model, field.name)).tolist()
        for field in fields(model)
    }
    files.write_json_file(spark, path, payload)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Read a saved model."""
    payload = files.read_json_file(spark, path)
    mean = np.array(payload["mean"])
    variances = np.array(payload["variances"])
    axes = np.reshape(payload["axes"], (len(mean), len(variances)))
    return WhiteningModel(
        payload["n"], mean, axes, variances, payload["total_variance"]
    )


def _as_matrix(
    vectors: pa.ListArray, min_width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix rows, with invalid vectors zeroed, and a validity mask."""
    sizes = row_sizes(vectors)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    n_non_finite = np.bincount(row_ids[~np.isfinite(values)], minlength=len(sizes))
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (n_non_finite == 0)
    width = (sizes * is_valid).max(initial=min_width)
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {width} entries; at most {MAX_DIMENSIONS} are supported"
        )
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < (sizes * is_valid)[:, None]] = values[is_valid[row_ids]]
    return matrix, is_valid


def _batch_moments(batch: pa.RecordBatch) -> Moments | None:
    matrix, is_valid = _as_matrix(batch.column(0))
    if not is_valid.any():
        return None
    # Shift by the first valid vector so that constant dimensions have a deviation of exactly 0.
    origin = matrix[is_valid.argmax()]
    shifted = matrix[is_valid] - origin
    centred = shifted - (mean := shifted.mean(axis=0))
    return len(centred), origin + mean, centred.T @ centred


def _merge_moments(*both: Moments) -> Moments:
    width = max(len(mean) for _, mean, _ in both)
    (n, mean, scatter), (other_n, other_mean, other_scatter) = (
        (count, *(np.pad(arr, (0, width - len(arr))) for arr in arrays))
        for count, *arrays in both
    )
    delta = other_mean - mean
    other_weight = other_n / (n + other_n)
    between_scatter = np.outer(delta, delta) * (n * other_weight)
    return (
        n + other_n,
        mean + delta * other_weight,
        scatter + other_scatter + between_scatter,
    )
