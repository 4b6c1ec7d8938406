"""Array column expressions for embeddings, feature maps and class scores."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, as_column, finite_or_null


def is_complete_vector(values: ColumnOrName, length: int) -> Column:
    """Check that the array has exactly `length` elements, all non-null and finite."""
    return (F.size(values) == length) & F.forall(
        values, lambda value: finite_or_null(value).isNotNull()
    )


def strided_sums(values: ColumnOrName, length: int, stride: int) -> Column:
    """Sum every `stride`-th element, returning one sum per starting offset below `stride`."""
    values = as_column(values)
    return F.transform(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.aggregate(
            F.sequence(offset, F.lit(length - 1), F.lit(stride)),
            F.lit(0.0),
            lambda acc, index: acc + F.get(values, index).cast("double"),
        ),
    )


def global_average_pool(feature_map: ColumnOrName, shape: Sequence[int]) -> Column:
    """Return per-channel means of a flattened channels-last feature map, or null if incomplete."""
    length, channels = math.prod(shape), shape[-1]
    sums = strided_sums(feature_map, length, channels)
    means = F.transform(sums, lambda total: total / (length // channels))
    return F.when(is_complete_vector(feature_map, length), means)


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def softmax(logits: ColumnOrName) -> Column:
    """Convert an array of logits to probabilities."""
    log_normalizers = F.array_repeat(log_sum_exp(logits), F.size(logits))
    return F.zip_with(
        logits, log_normalizers, lambda logit, log_norm: F.exp(logit - log_norm)
    )


def log_sum_exp(logits: ColumnOrName) -> Column:
    """Compute log(sum(exp(logits))) without overflow for large logits."""
    return F.aggregate(
        logits,
        F.lit(-math.inf),
        lambda acc, logit: F.greatest(acc, logit) + F.log1p(F.exp(-F.abs(acc - logit))),
    )
