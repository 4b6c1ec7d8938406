"""Batch inference on photos with saved classifiers and user-supplied ONNX networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import nested_literal
from oddsmith.jobs import storing_job
from oddsmith.operators.splits import SPLIT
from oddsmith.plans.photos.features import (
    KEY,
    LABEL,
    read_photos,
    write_unreadable_paths,
    build_class_index,
)
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table
from oddsmith.vision.images import Preprocessing
from oddsmith.vision.inference import NETWORK_FILE, ClassifierCard, batch_inference


@storing_job
def photo_class_scoring(
    spark: SparkSession, tables: str, classifier: str, output: str | None = None
) -> DataFrame:
    """Score each photo for every class of the saved `classifier`, preprocessed as in training."""
    outputs = Outputs.at(spark, output)
    photos = read_table(spark, tables, "photos")
    model_card = ClassifierCard.load(spark, classifier)
    if model_card.preprocessing is None:
        raise ValueError(f"The classifier at {classifier} takes embeddings, not photos")
    logits = batch_inference(
        photos, f"{classifier}/{NETWORK_FILE}", model_card.preprocessing
    )
    ranked_classes = F.sort_array(
        F.transform("output", lambda x, i: F.struct(-x, i.alias(LABEL)))
    )
    scores = logits.select(
        "*", F.posexplode(ranked_classes[LABEL]).alias("rank", LABEL)
    ).select(
        KEY,
        LABEL,
        F.get(nested_literal(model_card.class_names, "array<string>"), LABEL).alias(
            "class_name"
        ),
        F.get("output", LABEL).alias("score"),
        (F.col("rank") + 1).alias("place"),
    )
    scores = outputs.table("scores", scores)
    write_unreadable_paths(photos, scores.filter("place = 1"), outputs)
    return scores


@storing_job
def score_photos(
    spark: SparkSession,
    tables: str,
    network: str,
    output: str | None = None,
    size: int = 200,
) -> DataFrame:
    """Preprocess each photo as in serving and return the first output of the ONNX `network`."""
    outputs = Outputs.at(spark, output)
    photos = read_table(spark, tables, "photos")
    scored = batch_inference(
        photos, network, Preprocessing(size, "nearest", "standard")
    )
    scored = scored.selectExpr(
        KEY, "output is not null as readable", "first_value", "output[0] as prediction"
    )
    scored = outputs.table("predictions", scored)
    outputs.table("unreadable", scored.filter(~F.col("readable")).select(KEY))
    return scored


@storing_job
def embed_photos(
    spark: SparkSession,
    tables: str,
    network: str,
    output: str | None = None,
    size: int = 150,
) -> DataFrame:
    """Embed photos by pooling the feature maps of a pretrained ONNX `network`.

    The `embeddings` output table is partitioned by split.
    """
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    preprocessing = Preprocessing(size, "nearest", "symmetric")
    pooled = batch_inference(photos, network, preprocessing, pool=True)
    pooled = pooled.dropna(subset="output").join(
        build_class_index(photos, outputs), "class_name"
    )
    embedding = F.col("output").cast("array<float>").alias("embedding")
    vectors = outputs.table(
        "embeddings", pooled.select(KEY, SPLIT, LABEL, embedding), [SPLIT]
    )
    write_unreadable_paths(photos, vectors, outputs)
    return vectors
