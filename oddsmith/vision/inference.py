"""Run batch inference on a DataFrame with an ONNX model."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.runtime import spread
from oddsmith.sources import files
from oddsmith.vision.images import CONTENT, Preprocessing, map_slices
from oddsmith.vision.png import decode_png

NETWORK_FILE = "network.onnx"
CARD_FILE = "classifier.json"

_INPUT_TYPES = {"tensor(float)": np.float32, "tensor(double)": np.float64}


@dataclass(frozen=True)
class ClassifierCard:
    """Metadata needed to serve a trained classifier: class names and preprocessing settings."""

    class_names: Sequence[str]
    preprocessing: Preprocessing | None

    def save(self, spark: SparkSession, model_bytes: bytes, folder: str) -> None:
        """Write the ONNX model and this model card to a folder."""
        files.write_bytes(spark, f"{folder}/{NETWORK_FILE}", model_bytes)
        files.write_json_file(spark, f"{folder}/{CARD_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClassifierCard":
        """Load the model card of a saved classifier."""
        card = files.read_json_file(spark, f"{folder}/{CARD_FILE}")
        settings = card["preprocessing"]
        return cls(card["class_names"], settings and Preprocessing(**settings))


def batch_inference(
    df: DataFrame, model_path: str, source: Preprocessing | str, pool: bool = False
) -> DataFrame:
    """Replace the input column with the model's flattened `output`, which is null for null inputs.

    `source` is either the preprocessing for the PNG files in `CONTENT` or the name of a column of
    flattened tensors. `first_value` holds the first element of the input tensor as a sanity check
    on preprocessing. `pool` applies global average pooling to a channel-first feature map.

    The model file is size-checked, broadcast and loaded once per task.
    """
    spark = df.sparkSession
    model_broadcast = spark.sparkContext.broadcast(files.read_bytes(spark, model_path))
    input_col, df = (source, df) if isinstance(source, str) else (CONTENT, spread(df))

    def preprocess(value: object) -> object:
        if isinstance(source, str):
            return value
        return None if (rgb := decode_png(value)) is None else source.tensor(rgb)

    def init_task() -> Callable:
        predict = _load_network(model_broadcast.value)

        def predict_slice(values: list) -> tuple[list, list]:
            inputs = list(map(preprocess, values))
            first_values = [None] * len(inputs)
            outputs = [None] * len(inputs)
            if valid_indices := [
                i for i, value in enumerate(inputs) if value is not None
            ]:
                tensors = np.stack([inputs[i] for i in valid_indices])
                for i, tensor, output in zip(valid_indices, tensors, predict(tensors)):
                    output = (
                        output.reshape(len(output), -1).mean(axis=1) if pool else output
                    )
                    first_values[i], outputs[i] = tensor.flat[0], np.ravel(
                        output
                    ).astype(float)
            return first_values, outputs

        return predict_slice

    added_schema = "first_value double, output array<double>"
    return map_slices(df, [input_col], added_schema, init_task, drops=[input_col])


def _load_network(model_bytes: bytes) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
    (input_spec,) = session.get_inputs()
    batch_dim, *shape = input_spec.shape

    def predict(tensors: np.ndarray) -> np.ndarray:
        tensors = tensors.astype(_INPUT_TYPES[input_spec.type], copy=False)
        if tensors.ndim == 2:
            tensors = tensors.reshape(len(tensors), *shape)
        batches = np.split(tensors, len(tensors)) if batch_dim == 1 else [tensors]
        return np.concatenate(
            [session.run(None, {input_spec.name: batch})[0] for batch in batches]
        )

    return predict
