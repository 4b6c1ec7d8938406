"""Build a tokenized training mix: quality filtering, exact and near deduplication, mixing, BPE.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve the input columns, regardless of their names. Every stage processes
texts without truncation, treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.byte_bpe import broadcast_vocabulary, encode_and_decode
from oddsmith.llm.corpus import read_corpus, text_or_empty
from oddsmith.llm.exact_dedup import drop_exact_duplicates
from oddsmith.llm.jaccard_join import drop_near_duplicates
from oddsmith.llm.mixing import assign_cyclic_weights, mix_sources
from oddsmith.llm.quality import drop_low_quality_documents, fit_quality_classifier
from oddsmith.llm.queries import (
    MIN_QUALITY,
    NUM_SHARDS,
    WEIGHT_CYCLE,
    read_training_labels,
)
from oddsmith.runtime import stored_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop low-quality documents.

    Texts with no words are always dropped, and duplicate rows are kept or dropped together. If the
    labels do not cover both classes, the remaining documents are scored by the fraction of positive
    labels, or kept if there are no labels.
    """
    model = fit_quality_classifier(docs, read_training_labels(spark, sf_dir))
    return drop_low_quality_documents(docs, model, MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id, nulls last. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, identical rows are reduced to one, and texts with no words never match.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights 1, 2, 3, 1, 2, 3, ...

    The null source sorts last, duplicate rows are sampled separately, and texts with no words are
    dropped.
    """
    mixture = mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), shards=NUM_SHARDS
    )
    return mixture.whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE `token_ids`; `decodes_back` flags a lossless round trip.

    Every row is encoded, and empty text yields no tokens. Existing `token_ids`, `n_tokens` and
    `decodes_back` columns are overwritten.
    """
    passthrough_cols = F.struct("*").dropFields(
        "text", "token_ids", "n_tokens", "decodes_back"
    )
    encoded_df = encode_and_decode(
        docs.select(passthrough_cols.alias("row"), "text"), broadcast_vocabulary(spark)
    )
    is_lossless = F.col("decoded") == text_or_empty().cast("binary")
    return encoded_df.select(
        "row.*", "token_ids", "n_tokens", is_lossless.alias("decodes_back")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each stage's output is written to Parquet and read by the next."""

    @stored_step
    def run_stages(n_stages: int) -> DataFrame:
        docs = run_stages(n_stages - 1) if n_stages > 1 else read_corpus(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))
