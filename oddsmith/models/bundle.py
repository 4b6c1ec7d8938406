"""Model persistence. A bundle is a folder containing an encoder, a model and its model card."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.models.dataset import Dataset, Fit, Learner, Model, Untrained
from oddsmith.models.encoding import Encoder
from oddsmith.models.ensembles import NODE_SCHEMA, TreeModel
from oddsmith.models.linear import LinearModel
from oddsmith.runtime import small_frame
from oddsmith.sources import files

ENCODER_FILE = "encoder.json"
MODEL_FILE = "model.json"
CARD_FILE = "card.json"
NODES_FOLDER = "nodes"
TREE_SETTINGS = ("n_trees", "weight", "offset", "link", "drawn")
CARD_SCHEMA = """
    model_type string, parameters map<string, string>, label string,
    rows map<string, bigint>, metrics map<string, map<string, double>>, best_round int,
    features array<string>, numeric_features array<string>, categorical_features array<string>,
    encoded_features array<string>, n_features int"""


def save_encoder(spark: SparkSession, encoder: Encoder, folder: str) -> None:
    """Write an encoder's columns and categories."""
    files.write_json_file(spark, f"{folder}/{ENCODER_FILE}", asdict(encoder))


def load_encoder(spark: SparkSession, folder: str) -> Encoder:
    """Read an encoder written by `save_encoder`."""
    return Encoder(**files.read_json_file(spark, f"{folder}/{ENCODER_FILE}"))


def build_training_record(
    data: Dataset, learner: Learner, metrics: Mapping[str, Mapping[str, float | None]]
) -> dict:
    """Build the training metadata and per-split metrics for a model card."""
    return {
        "model_type": type(learner).__name__,
        "parameters": asdict(learner),
        "label": data.label,
        "rows": data.sizes,
        "metrics": metrics,
    }


def save_model(
    spark: SparkSession, model: Model, folder: str, record: Mapping = ()
) -> None:
    """Write a bundle. The model card is written last, so it marks an initial save as complete."""
    save_encoder(spark, model.encoder, folder)
    payload = {"kind": type(model).__name__}
    if isinstance(model, LinearModel):
        payload |= {
            "intercept": model.intercept,
            "weights": model.weights,
            "link": model.link,
        }
    elif isinstance(model, TreeModel):
        model.own_nodes(spark).write.parquet(f"{folder}/{NODES_FOLDER}", "overwrite")
        payload |= {name: getattr(model, name) for name in TREE_SETTINGS}
    files.write_json_file(spark, f"{folder}/{MODEL_FILE}", payload)

    features = model.encoder.features
    card = dict(record) | {
        "features": features.columns,
        "numeric_features": features.numeric,
        "categorical_features": features.categorical,
        "encoded_features": model.encoder.names,
        "n_features": len(model.encoder.names),
    }
    files.write_json_file(spark, f"{folder}/{CARD_FILE}", card)


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a bundle."""
    return files.exists(spark, f"{folder}/{CARD_FILE}")


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a bundle's encoder and model. Scores match those of the original model exactly."""
    encoder = load_encoder(spark, folder)
    payload = files.read_json_file(spark, f"{folder}/{MODEL_FILE}")
    type_name = payload.pop("kind")
    if type_name == TreeModel.__name__:
        payload["nodes"] = spark.read.schema(NODE_SCHEMA).parquet(
            f"{folder}/{NODES_FOLDER}"
        )
    model_types = {
        model_type.__name__: model_type
        for model_type in (LinearModel, TreeModel, Untrained)
    }
    return model_types[type_name](encoder, **payload)


@dataclass(frozen=True)
class SavedModelLoader(Learner):
    """Learner adapter that loads a saved model instead of fitting one, for model comparisons."""

    folder: str

    def fit(self, data: Dataset, spec: Fit, encoder: Encoder) -> Model:
        """Load the model."""
        return load_model(data.spark, self.folder)


def load_card(spark: SparkSession, folder: str) -> dict:
    """Read a bundle's model card."""
    return files.read_json_file(spark, f"{folder}/{CARD_FILE}")


def load_versions(spark: SparkSession, folder: str) -> dict[str, Model]:
    """Load every bundle directly under a folder, keyed by subfolder name."""
    paths = {name: f"{folder}/{name}" for name in files.list_subfolders(spark, folder)}
    return {
        name: load_model(spark, path)
        for name, path in paths.items()
        if has_model(spark, path)
    }


def load_model_cards(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the given bundles' model cards into one DataFrame. Paths may be glob patterns."""
    if not folders:
        return small_frame(spark, [], CARD_SCHEMA)
    paths = [f"{folder}/{CARD_FILE}" for folder in folders]
    return spark.read.schema(CARD_SCHEMA).json(paths, multiLine=True, mode="FAILFAST")
