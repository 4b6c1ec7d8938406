"""Training and hyperparameter tuning for garment classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.arrays import argmax, softmax
from oddsmith.functions.values import finite_or_null
from oddsmith.jobs import job
from oddsmith.operators.classification import multiclass_metrics
from oddsmith.operators.learning_curves import as_series, history_summary
from oddsmith.operators.splits import SPLIT
from oddsmith.plans.photos.features import (
    KEY,
    LABEL,
    parse_photo_paths,
    read_photos,
    build_labelled_tensors,
    build_class_index,
)
from oddsmith.runtime import cached, materialize, small_frame
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table
from oddsmith.vision.images import Preprocessing
from oddsmith.vision.inference import NETWORK_FILE, ClassifierCard, batch_inference
from oddsmith.vision.network import Architecture
from oddsmith.vision.training import (
    EPOCH_SCHEMA,
    TrainingConfig,
    to_training_examples,
    shard_by_key,
    train_networks,
)

CLASSIFIER_FOLDER = "classifier"
TRAIN_VAL_SPLITS = ("train", "validation")
# Suitable for up to a few hundred thousand photos. See `shard_by_key`.
NUM_SHARDS = 4
# Class names are stored with the model, so their number must be bounded.
MAX_CLASSES = 100_000
HEAD_PREPROCESSING = Preprocessing(8, "nearest", "symmetric")
LEARNING_RATE = 0.001
HIDDEN_UNITS = 100
DROPOUT = 0.2
SEARCH_SPACE = {
    "learning_rate": (0.0001, 0.001, 0.01, 0.1),
    "size_inner": (10, 100, 1000),
    "droprate": (0.0, 0.2, 0.5, 0.8),
}
METRIC_SERIES = {
    "train_losses": "train_loss",
    "val_losses": "val_loss",
    "val_accuracies": "val_accuracy",
}


def _collect_class_names(classes: DataFrame) -> list[str]:
    rows = classes.orderBy(LABEL).take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"A classifier can have at most {MAX_CLASSES} classes")
    return [row.class_name for row in rows]


def _build_examples(tensors: DataFrame, key_col: str, shards: int) -> DataFrame:
    sharded = shard_by_key(
        tensors.filter(F.col(SPLIT).isin(*TRAIN_VAL_SPLITS)), key_col, shards
    )
    return to_training_examples(sharded, "tensor", LABEL, F.col(SPLIT) == "train")


def _train_and_classify(
    tensors: DataFrame,
    examples: DataFrame,
    input_shape: tuple[int, ...],
    model_card: ClassifierCard,
    epochs: int,
    outputs: Outputs,
) -> DataFrame:
    """Train, checkpoint each new best epoch, and classify all tensors with the best checkpoint."""
    spark = outputs.spark
    history = []
    best_epoch = None
    network = Architecture(
        input_shape, max(len(model_card.class_names), 1), HIDDEN_UNITS, DROPOUT
    )
    with cached(examples):
        for (epoch,) in train_networks(
            examples, [TrainingConfig(network, LEARNING_RATE)], epochs
        ):
            history.append(epoch.figures())
            if best_epoch is None or (epoch.val_accuracy or 0) > (
                best_epoch.val_accuracy or 0
            ):
                best_epoch, best_model = epoch, network.export(epoch.weights)
                model_card.save(
                    spark,
                    best_model,
                    outputs.path(f"checkpoints/epoch_{epoch.number:03d}"),
                )
    model_card.save(spark, best_model, outputs.path(CLASSIFIER_FOLDER))
    outputs.table("history", small_frame(spark, history, EPOCH_SCHEMA))

    model_path = outputs.path(f"{CLASSIFIER_FOLDER}/{NETWORK_FILE}")
    predictions = materialize(batch_inference(tensors, model_path, "tensor"))
    test_df = predictions.filter(F.col(SPLIT) == "test")
    outputs.report("test", multiclass_metrics(test_df, LABEL, "output"))
    return predictions.withColumn("probabilities", softmax("output")).select(
        *tensors.drop("tensor", "class_name").columns,
        argmax("probabilities").alias("predicted_index"),
        "probabilities",
        F.lit(best_epoch.number).alias("best_epoch"),
    )


@job
def photo_classifier_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    epochs: int = 50,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Train and save a `classifier` with a hidden layer and dropout.

    Returns the predictions of the best epoch's checkpoint.
    """
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    classes = build_class_index(photos, outputs)
    tensors = materialize(build_labelled_tensors(photos, classes, HEAD_PREPROCESSING))
    model_card = ClassifierCard(_collect_class_names(classes), HEAD_PREPROCESSING)
    examples = _build_examples(tensors, KEY, shards)
    return _train_and_classify(
        tensors, examples, HEAD_PREPROCESSING.shape, model_card, epochs, outputs
    )


def _load_labelled_embeddings(
    tables: str, length: int, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Return the valid, deduplicated embeddings as labelled tensors, along with the class index."""
    embeddings = read_table(outputs.spark, tables, "photo_embeddings")
    is_finite = F.forall("embedding", lambda value: finite_or_null(value).isNotNull())
    valid_df = parse_photo_paths(embeddings).filter(
        is_finite & (F.size("embedding") == length)
    )
    classes = build_class_index(valid_df, outputs)
    vectors = valid_df.withColumnRenamed("embedding", "tensor").dropDuplicates(
        ["vector_id"]
    )
    vectors = materialize(vectors.join(classes, "class_name"))
    outputs.table(
        "left_out", embeddings.drop("embedding").join(vectors, "vector_id", "left_anti")
    )
    if any(
        vectors.filter(F.col(SPLIT) == split).isEmpty() for split in TRAIN_VAL_SPLITS
    ):
        vectors = vectors.limit(0)
    return vectors, classes


@job
def photo_embedding_head_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    length: int = 512,
    epochs: int = 50,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Train the classifier head on stored embeddings and classify them with the best checkpoint.

    Vectors with an invalid path, a size other than `length` or non-finite values are listed in
    `left_out`. The result is empty if either the train or the validation split is empty.
    """
    outputs = Outputs.at(spark, output)
    vectors, classes = _load_labelled_embeddings(tables, length, outputs)
    model_card = ClassifierCard(_collect_class_names(classes), None)
    examples = _build_examples(vectors, "vector_id", shards)
    return _train_and_classify(
        vectors, examples, (length,), model_card, epochs, outputs
    )


def _build_search_config(
    param: str, value: float, input_shape: tuple[int, ...], n_classes: int
) -> TrainingConfig:
    """Build the training config for one hyperparameter value.

    The learning rate is tuned without a hidden layer, and the hidden layer size without dropout.
    """
    layer_kwargs = {
        "learning_rate": {},
        "size_inner": {"hidden": value},
        "droprate": {"hidden": HIDDEN_UNITS, "dropout": value},
    }
    learning_rate = value if param == "learning_rate" else LEARNING_RATE
    return TrainingConfig(
        Architecture(input_shape, n_classes, **layer_kwargs[param]), learning_rate
    )


def _tune_heads(
    examples: DataFrame,
    input_shape: tuple[int, ...],
    classes: DataFrame,
    epochs: int,
    outputs: Outputs,
) -> DataFrame:
    """Train one head per `SEARCH_SPACE` value in shared data passes and summarise each trial."""
    n_classes = max(len(_collect_class_names(classes)), 1)
    trials = [
        (param, value) for param, values in SEARCH_SPACE.items() for value in values
    ]
    configs = [_build_search_config(*trial, input_shape, n_classes) for trial in trials]
    with cached(examples):
        rows = [
            (*trial, *epoch.figures())
            for epoch_results in train_networks(examples, configs, epochs)
            for trial, epoch in zip(trials, epoch_results)
        ]
    history = small_frame(
        outputs.spark, rows, f"axis string, setting double, {EPOCH_SCHEMA}"
    )
    outputs.table("history", history)
    keys = ["axis", "setting"]
    return as_series(history, "epoch", METRIC_SERIES, keys).join(
        history_summary(history, keys), keys
    )


@job
def photo_head_search(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    epochs: int = 10,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Tune learning rate, hidden layer size and dropout, saving each trial's training history."""
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    classes = build_class_index(photos, outputs)
    examples = _build_examples(
        materialize(build_labelled_tensors(photos, classes, HEAD_PREPROCESSING)),
        KEY,
        shards,
    )
    return _tune_heads(examples, HEAD_PREPROCESSING.shape, classes, epochs, outputs)


@job
def photo_embedding_head_search(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    length: int = 512,
    epochs: int = 10,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Tune the head's learning rate, hidden layer size and dropout on stored photo embeddings.

    Excludes the same vectors as `photo_embedding_head_training`.
    """
    outputs = Outputs.at(spark, output)
    vectors, classes = _load_labelled_embeddings(tables, length, outputs)
    examples = _build_examples(vectors, "vector_id", shards)
    return _tune_heads(examples, (length,), classes, epochs, outputs)
