"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed statistics of the full text. Its covariance is
shrunk towards the pooled covariance and then towards a spherical one (Friedman, 1989). The log-odds
of good quality are the difference of the two log-densities, computed from cached Cholesky factors.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.batches import (
    split_lowercase_words,
    row_sizes,
    get_text_buffers,
    with_computed_columns,
)
from oddsmith.llm.corpus import text_or_empty
from oddsmith.operators.folding import add_sums, fold_batches
from oddsmith.runtime import materialize
from oddsmith.sources import files

# Byte categories. Any byte not listed counts as a symbol.
_BYTE_KINDS = {
    "letter": [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)],
    "capital": range(ord("A"), ord("Z") + 1),
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "stop": b".,;:?'\"()-",
}
STATISTICS = (
    "words",
    "word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "short_word_share",
    "top_word_share",
    "word_variety",
    "repeated_pair_share",
)
# Keeps a covariance invertible when a statistic is constant among the labelled rows.
MIN_VARIANCE = 1e-3


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the `STATISTICS` of each text, taking logs of sizes and square roots of ratios."""
    n_docs = len(texts)
    data, offsets = get_text_buffers(texts)
    byte_to_kind = np.full(256, len(_BYTE_KINDS), np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    n_kinds = len(_BYTE_KINDS) + 1
    bin_indices = (
        np.repeat(np.arange(n_docs) * n_kinds, np.diff(offsets)) + byte_to_kind[data]
    )
    kind_counts = np.bincount(bin_indices, minlength=n_docs * n_kinds).reshape(
        n_docs, n_kinds
    )
    _, n_uppercase, n_digits, n_whitespace, n_punctuation, n_symbols = kind_counts.T
    n_non_whitespace = np.diff(offsets) - n_whitespace

    words = split_lowercase_words(texts)
    n_words = row_sizes(words)
    encoded = words.values.dictionary_encode()
    doc_indices = np.repeat(np.arange(n_docs), n_words)
    word_ids = encoded.indices.to_numpy()
    vocab_size = max(len(encoded.dictionary), 1)
    doc_word_keys, key_indices, word_counts = np.unique(
        doc_indices * vocab_size + word_ids, return_inverse=True, return_counts=True
    )
    top_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(top_word_counts, doc_word_keys // vocab_size, word_counts)
    bigrams = np.sort(
        (key_indices[:-1] * vocab_size + word_ids[1:])[
            doc_indices[:-1] == doc_indices[1:]
        ]
    )
    repeated_bigram_docs = (
        doc_word_keys[bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size]
        // vocab_size
    )

    def sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(count / np.maximum(total, 1))

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_non_whitespace / np.maximum(n_words, 1)),
            sqrt_ratio(n_uppercase, n_non_whitespace),
            sqrt_ratio(n_digits, n_non_whitespace),
            sqrt_ratio(n_symbols, n_non_whitespace),
            sqrt_ratio(n_punctuation, n_words),
            sqrt_ratio(
                np.bincount(
                    doc_indices[row_sizes(words.values) <= 3], minlength=n_docs
                ),
                n_words,
            ),
            sqrt_ratio(top_word_counts, n_words),
            np.log1p(np.bincount(doc_word_keys // vocab_size, minlength=n_docs))
            / np.log1p(np.maximum(n_words, 1)),
            sqrt_ratio(np.bincount(repeated_bigram_docs, minlength=n_docs), n_words),
        ]
    )


@dataclass(frozen=True)
class Discriminant:
    """The `priors`, `means` and shrunk `covariances` of class 0 (poor) and class 1 (good)."""

    priors: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each class's inverse Cholesky factor and log-density constant, including the log prior."""
        factors = np.linalg.cholesky(self.covariances)
        half_log_det = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return np.linalg.inv(factors), np.log(self.priors) - half_log_det

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        """Return the natural log-odds of class 1 versus class 0 for each row."""
        log_prob_poor, log_prob_good = (
            constant - np.square((statistics - mean) @ whitening.T).sum(axis=1) / 2
            for mean, whitening, constant in zip(self.means, *self._factors)
        )
        return log_prob_good - log_prob_poor


def save_discriminant(spark: SparkSession, model: Discriminant, path: str) -> None:
    """Write a model as a JSON file."""
    params = {
        name: getattr(model, name).tolist()
        for name in ("priors", "means", "covariances")
    }
    files.write_json_file(spark, path, params)


def load_discriminant(spark: SparkSession, path: str) -> Discriminant:
    """Load a saved model."""
    return Discriminant(
        **{k: np.array(v) for k, v in files.read_json_file(spark, path).items()}
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    pooled_shrinkage: float = 0.8,
    spherical_shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on all documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    `pooled_shrinkage` and `spherical_shrinkage` weight the two covariance shrinkage targets.
    Features are derived only from the text. Null ids and other label values are ignored, labels are
    deduplicated, and an id with both labels contributes to both classes. If either class has no
    rows, the model predicts the smoothed fraction of good rows for every document.
    """
    labels = materialize(
        labels.filter("quality in (0, 1)").select("doc_id", "quality").distinct()
    )

    def extract_features(texts: pa.Array) -> tuple:
        return (list(compute_document_statistics(texts)),)

    features_df = with_computed_columns(
        docs, text_or_empty(), extract_features, "x array<double>"
    ).select("doc_id", "x")
    training_df = materialize(features_df.join(labels, "doc_id").select("quality", "x"))
    n_features = len(STATISTICS)

    def compute_moments(batch: pa.RecordBatch) -> list[tuple]:
        x = batch["x"].flatten().to_numpy().reshape(-1, n_features)
        quality = batch["quality"].to_numpy()
        return [
            (len(c), c.sum(axis=0), c.T @ c) for c in (x[quality == 0], x[quality == 1])
        ]

    zero_moments = [(0, np.zeros(n_features), np.zeros((n_features, n_features)))] * 2
    class_moments = fold_batches(training_df, compute_moments, add_sums) or zero_moments
    counts, sums, cross_products = map(np.array, zip(*class_moments))
    return _fit_regularized_discriminant(
        counts, sums, cross_products, pooled_shrinkage, spherical_shrinkage
    )


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Add `score`, the probability (0 to 1) that a text is of good quality, without a shuffle.

    Null texts and texts without words score 0. Identical texts get identical scores, and long texts
    are not truncated. An existing `score` column is replaced, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> tuple:
        statistics = compute_document_statistics(texts)
        has_words = statistics[:, STATISTICS.index("words")] > 0
        return (has_words * np.exp(-np.logaddexp(0, -model.log_odds(statistics))),)

    return with_computed_columns(docs, text_or_empty(), score_batch, "score double")


def drop_low_quality_documents(
    docs: DataFrame, model: Discriminant, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the original columns."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _fit_regularized_discriminant(
    counts: np.ndarray,
    sums: np.ndarray,
    cross_products: np.ndarray,
    pooled_shrinkage: float,
    spherical_shrinkage: float,
) -> Discriminant:
    n_features = sums.shape[1]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            priors, np.zeros((2, n_features)), np.array([np.eye(n_features)] * 2)
        )
    means = sums / counts[:, None]
    class_covs = (
        cross_products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    blended_covs = (1 - pooled_shrinkage) * class_covs + pooled_shrinkage * pooled_cov
    # Scale the spherical target by each feature's pooled variance to make shrinkage scale-invariant.
    pooled_var = np.maximum(np.diag(pooled_cov), MIN_VARIANCE)
    target_scale = (np.diagonal(blended_covs, axis1=1, axis2=2) / pooled_var).mean(
        axis=1
    )
    shrunk_covs = (
        1 - spherical_shrinkage
    ) * blended_covs + spherical_shrinkage * target_scale[:, None, None] * np.diag(
        pooled_var
    )
    return Discriminant(priors, means, shrunk_covs + MIN_VARIANCE * np.eye(n_features))
