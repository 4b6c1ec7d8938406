"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.batches import (
    sizes_to_offsets,
    row_sizes,
    slice_by_size,
    with_computed_columns,
)
from oddsmith.llm.corpus import text_or_empty
from oddsmith.llm.ftrl import INTERCEPT_INDEX, SHARD_SCHEMA, Ftrl, SparseWeights
from oddsmith.llm.word_grams import WordGrams, deduplicate_occurrences
from oddsmith.operators.joins import bloom_semi_join
from oddsmith.runtime import materialize, stored_step
from oddsmith.sources import files

# Target bytes of text per shard. A task trains on a shard sequentially with its features in memory.
SHARD_BYTES = 12 << 20
MIN_SHARDS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor (`grams`) and the fitted `weights` for its features."""

    grams: WordGrams
    weights: SparseWeights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grams: WordGrams = WordGrams(),
    optimizer: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the full text of every document labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Features come from the text only. Null ids and other label values are ignored, and duplicate
    rows in either table count once. An id with both labels is an example of both classes. With no
    training examples, every text scores 1/3.

    Examples are sharded and sorted by hash, so the result is independent of input order and
    duplicate texts are spread across shards. Features are extracted once and reused in every epoch.
    """
    examples = _build_training_examples(docs, labels)
    n, n_toxic, n_bytes = examples.agg(
        F.count("*"), F.sum("toxic"), F.sum("n_bytes")
    ).first()
    n_shards = max(MIN_SHARDS, math.ceil((n_bytes or 0) / shard_bytes))
    log_odds = math.log(((n_toxic or 0) + 1) / (n - (n_toxic or 0) + 2))
    shards = _build_shards(examples, n_shards, grams, optimizer.l1)
    return ToxicityModel(grams, optimizer.fit(shards, log_odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability (0 to 1) that the untruncated text is toxic.

    Null texts and texts without words are scored on the intercept alone. Identical texts get
    identical scores. All rows are kept, an existing `score` column is replaced, and empty input
    gives empty output. Only non-zero weights are broadcast, and no shuffle is needed.
    """
    grams = model.grams
    weights = (model.weights.coordinates, model.weights.weights)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> tuple:
        sparse_weights = SparseWeights(*broadcast_weights.value)
        row_ids, feature_ids = grams.occurrences(texts)
        mask = _might_be_known(feature_ids, sparse_weights.coordinates)
        row_ids, feature_ids = deduplicate_occurrences(row_ids[mask], feature_ids[mask])
        terms = sparse_weights.at(feature_ids) * grams.values(feature_ids)
        log_odds = sparse_weights.at(INTERCEPT_INDEX) + np.bincount(
            row_ids, terms, len(texts)
        )
        return (np.exp(-np.logaddexp(0, -log_odds)),)

    return with_computed_columns(
        docs, F.make_valid_utf8(text_or_empty()), score_batch, "score double"
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model as a JSON file."""
    weights = {name: values.tolist() for name, values in asdict(model.weights).items()}
    files.write_json_file(spark, path, {"grams": asdict(model.grams), **weights})


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Read a saved model."""
    payload = files.read_json_file(spark, path)
    grams = payload["grams"] | {"shapes": tuple(map(tuple, payload["grams"]["shapes"]))}
    weights = SparseWeights(
        np.array(payload["coordinates"], np.int32), np.array(payload["weights"])
    )
    return ToxicityModel(WordGrams(**grams), weights)


@stored_step
def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = materialize(
        labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    )
    labelled_docs = bloom_semi_join(docs.select("doc_id", "text"), labels, "doc_id")
    text = F.make_valid_utf8(text_or_empty())
    examples = labelled_docs.join(labels.hint("shuffle_hash"), "doc_id").select(
        F.xxhash64("doc_id", text, "toxic").alias("draw"),
        text.alias("text"),
        (F.octet_length(text) + 1).alias("n_bytes"),
        F.col("toxic").cast("byte"),
    )
    # Duplicate rows would all hash to the same shard.
    return examples.dropDuplicates(["draw"])


@stored_step
def _build_shards(
    examples: DataFrame, n_shards: int, grams: WordGrams, l1: float
) -> DataFrame:
    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, grams, l1), SHARD_SCHEMA
    )


def _pack_shard(examples: pa.Table, grams: WordGrams, l1: float) -> pa.Table:
    """Pack a shard into one row, dropping features too rare in it to exceed the `l1` penalty."""
    examples = examples.sort_by("draw")
    texts = examples["text"].combine_chunks()
    chunk_features = []
    for chunk in slice_by_size(row_sizes(texts)):
        row_ids, feature_ids = deduplicate_occurrences(*grams.occurrences(texts[chunk]))
        chunk_features.append(
            (np.bincount(row_ids, minlength=len(texts[chunk])), feature_ids)
        )
    vocab, freqs = np.unique(
        np.concatenate([ids for _, ids in chunk_features]), return_counts=True
    )
    vocab = np.append(
        np.int32(INTERCEPT_INDEX), vocab[freqs * grams.values(vocab) > l1]
    )

    sizes, features = [], []
    for features_per_text, feature_ids in chunk_features:
        indices = (np.searchsorted(vocab, feature_ids, "right") - 1).astype(np.int32)
        in_vocab = vocab[indices] == feature_ids
        offsets = sizes_to_offsets(in_vocab)[sizes_to_offsets(features_per_text)]
        features.append(np.insert(indices[in_vocab], offsets[:-1], 0))
        sizes.append(np.diff(offsets) + 1)
    shard = {
        "coordinates": vocab,
        "values": np.append(1.0, grams.values(vocab[1:])).astype(np.float32),
        "starts": sizes_to_offsets(np.concatenate(sizes)),
        "features": np.concatenate(features),
        "labels": examples["toxic"].to_numpy(),
    }
    return pa.table(
        {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in shard.items()}
    )


def _might_be_known(feature_ids: np.ndarray, known_ids: np.ndarray) -> np.ndarray:
    """Run a fast membership test on the low bits that rejects most ids not in `known_ids`."""
    bitmap = np.zeros(1 << (64 * len(known_ids)).bit_length(), bool)
    bitmap[known_ids & (len(bitmap) - 1)] = True
    return bitmap[feature_ids & (len(bitmap) - 1)]
