"""Pool feature maps, and train and evaluate classification heads on frozen embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.arrays import argmax, global_average_pool, is_complete_vector
from oddsmith.jobs import job
from oddsmith.models.softmax import fit_softmax_head
from oddsmith.operators.classification import multiclass_metrics
from oddsmith.operators.splits import SPLIT, holdout_sizes, random_split
from oddsmith.runtime import materialize
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

KEY = "vec_id"
VECTOR = "embedding"
LABEL = "label"
LENGTH, CLASSES = 64, 10
# Shape of an embedding viewed as a feature map: (rows, columns, channels).
FEATURE_MAP_SHAPE = (4, 4, 4)
ALL_CLASSES = -1
SPLIT_SEED = 1


def filter_complete_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Keep rows whose vector has the expected length and no missing values."""
    return embeddings_df.filter(is_complete_vector(VECTOR, LENGTH))


def filter_labelled_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Keep complete vectors with a valid class label."""
    return filter_complete_vectors(embeddings_df).filter(
        F.col(LABEL).between(0, CLASSES - 1)
    )


def train_softmax_head(vectors_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Fit a linear `head` on 80% of the labelled vectors, save it and classify every vector."""
    split_df = random_split(materialize(vectors_df), KEY, SPLIT_SEED, holdout_sizes)
    train_df = split_df.filter(F.col(SPLIT) == "train")
    if train_df.isEmpty():
        null_exprs = (
            "int(null) as predicted_label",
            "cast(null as array<double>) as probabilities",
        )
        return split_df.selectExpr(KEY, SPLIT, LABEL, *null_exprs)

    head = fit_softmax_head(train_df, VECTOR, LABEL, CLASSES)
    head.save(outputs.path("head"))
    scored_df = head.transform(split_df, VECTOR)
    validation_df = scored_df.filter(F.col(SPLIT) == "val")
    outputs.report("validation", multiclass_metrics(validation_df, LABEL, "logits"))
    predicted_label = argmax("probabilities").alias("predicted_label")
    return scored_df.select(KEY, SPLIT, LABEL, predicted_label, "probabilities")


def metrics_by_class(scored_df: DataFrame, logits_col: str) -> DataFrame:
    """Compute cross-entropy and accuracy per true class and overall (labelled `ALL_CLASSES`)."""
    exploded_df = scored_df.withColumn(
        "group", F.explode(F.array(LABEL, F.lit(ALL_CLASSES)))
    )
    return multiclass_metrics(
        exploded_df, LABEL, logits_col, ["group"]
    ).withColumnRenamed("group", LABEL)


@job
def embedding_head_training(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a linear classifier on the stored embeddings, save it, and classify every vector."""
    vectors_df = filter_labelled_vectors(read_table(spark, tables, "embeddings"))
    return train_softmax_head(vectors_df, Outputs.at(spark, output))


@job
def embedding_average_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Apply global average pooling to each feature map, producing one mean per channel."""
    pooled = global_average_pool(VECTOR, FEATURE_MAP_SHAPE).alias("pooled")
    return read_table(spark, tables, "embeddings").select(KEY, pooled)
