"""Multiclass linear classifier trained on frozen feature vectors."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.models.encoding import FEATURES_COLUMN


@dataclass(frozen=True)
class SoftmaxHead:
    """A classification head with one weight vector and intercept per class."""

    fitted: LogisticRegressionModel

    def transform(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add the `logits` and `probabilities` array columns, in class order."""
        scored_df = self.fitted.transform(
            df.withColumn(FEATURES_COLUMN, array_to_vector(vector_col))
        )
        return scored_df.select(
            *df.columns,
            vector_to_array("rawPrediction").alias("logits"),
            vector_to_array("probability").alias("probabilities"),
        )

    def save(self, path: str) -> None:
        """Save the head in MLlib's format."""
        self.fitted.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "SoftmaxHead":
        """Load a head written by `save`."""
        return cls(LogisticRegressionModel.load(path))


def fit_softmax_head(
    df: DataFrame, vector_col: str, label_col: str, n_classes: int, c: float = 10.0
) -> SoftmaxHead:
    """Fit a head by minimising `c` times the total cross-entropy plus half the squared L2 norm.

    Weak L2 regularisation keeps the weights finite when the classes are perfectly separable.
    """
    if not (n_rows := df.count()):
        raise ValueError("There are no rows to fit the head on")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    train_df = df.select(
        array_to_vector(vector_col).alias(FEATURES_COLUMN),
        F.col(label_col).cast("double").alias("label", metadata=label_metadata),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1 / (c * n_rows), standardization=False
    )
    return SoftmaxHead(estimator.fit(train_df))
