"""Score text with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context of preceding bytes seen in training. If the byte is
unseen in that context, the model encodes an escape and backs off to a shorter context, excluding
the symbols already ruled out. Escapes use method C: the escape count is the number of distinct
symbols in the context.

The trie is stored as a DataFrame, so it can be of any size. Each node is keyed by its path: a 1 bit
followed by its bytes, packed into an integer. An n-gram is a context's path followed by one symbol.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import zero_if_null
from oddsmith.llm.batches import get_text_buffers
from oddsmith.llm.units import (
    MAX_BROADCAST_UNITS,
    Tokenizer,
    count_units,
    sum_over_units,
)
from oddsmith.runtime import materialize, stored_step
from oddsmith.sources import files

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8, so it serves as start-of-text padding and the end-of-text symbol.
BOUNDARY_BYTE = 0xFF
# The maximum context length whose n-grams fit in 64 bits.
MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A pretrained trie of contexts of up to `order` bytes.

    `trie` has one row per n-gram: its `path`, context `depth`, `count`, and the code length in
    `bits` of its last symbol. It also has one row per context, keyed by the negated path, whose
    `bits` is the backoff cost: the escape cost minus exclusion savings in the next shorter context.
    """

    order: int
    trie: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.trie.write.parquet(f"{path}/trie")
        files.write_json_file(
            self.trie.sparkSession, f"{path}/model.json", {"order": self.order}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PpmModel":
        """Load a saved model."""
        metadata = files.read_json_file(spark, f"{path}/model.json")
        return cls(metadata["order"], spark.read.parquet(f"{path}/trie"))


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model on every byte of every text, without deduplicating rows.

    A shorter context counts a symbol only when it was unseen in the longer one (update exclusion).
    These counts are independent of document order, so they match those from sequential training.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    return PpmModel(order, _build_trie(docs, order))


def compute_code_lengths(
    docs: DataFrame, model: PpmModel, broadcast_units: int = MAX_BROADCAST_UNITS
) -> DataFrame:
    """Return `locator`, `doc_id`, `bits`, `bits_per_byte` and `log10_probability` for each row.

    The full text is encoded, followed by an end-of-text symbol that counts as one byte; a null or
    empty text consists of only that symbol. Duplicate rows get identical scores. An untrained model
    uses 8 bits per byte. Other columns are ignored, and empty input gives empty output.
    """
    max_order_ngrams = model.trie.filter(
        (F.col("depth") == model.order) & (F.col("path") > 0)
    )
    max_order_ngrams = max_order_ngrams.withColumnRenamed("path", "unit")

    def add_code_lengths(ngrams: DataFrame) -> DataFrame:
        unseen = (
            ngrams.select("unit").distinct().join(max_order_ngrams, "unit", "left_anti")
        )
        code_lengths = max_order_ngrams.select("unit", "bits").union(
            _compute_ngram_bits(unseen, model)
        )
        return ngrams.join(code_lengths, "unit")

    doc_totals = sum_over_units(
        docs,
        _ngram_tokenizer(model.order),
        max_order_ngrams,
        add_code_lengths,
        broadcast_units,
    )
    return doc_totals.select(
        "locator",
        "locator.doc_id",
        "bits",
        (F.col("bits") / F.col("n_units")).alias("bits_per_byte"),
        (F.col("bits") * -log10(2)).alias("log10_probability"),
    )


def _ngram_tokenizer(order: int) -> Tokenizer:
    return Tokenizer(partial(_split_ngrams, order=order), "long")


def _split_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Return each text's highest-order n-grams, ending at every byte and the end-of-text symbol."""
    data, offsets = get_text_buffers(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    paths = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(order + 1):
        paths[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BOUNDARY_BYTE
    paths[:, order + 1] = 1
    return pa.ListArray.from_arrays(offsets, paths.view("<i8").ravel())


def _path_suffix(path: Column, n: Column) -> Column:
    """Return the path for the last `n` bytes of `path`."""
    marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n)
    return path.bitwiseAND(marker - 1) + marker


@stored_step
def _build_trie(docs: DataFrame, order: int) -> DataFrame:
    """Build the trie. Each grouping or join key has at most `ALPHABET_SIZE` rows, bounding skew."""
    path = F.col("path")
    depth = F.col("depth")
    count = F.col("count")
    max_order_counts = count_units(docs, _ngram_tokenizer(order))
    levels = [
        max_order_counts.select(
            F.col("unit").alias("path"), F.lit(order).alias("depth"), count
        )
    ]
    for _ in range(order):
        suffix_keys = (
            _path_suffix(path, depth).alias("path"),
            (depth - 1).alias("depth"),
        )
        levels.append(materialize(levels[-1].groupBy(*suffix_keys).count()))
    ngrams = reduce(DataFrame.union, levels).withColumn(
        "context", F.shiftright(path, 8)
    )

    parent_counts = ngrams.select(path.alias("shorter"), count.alias("count_in_parent"))
    with_parent = ngrams.withColumn("shorter", _path_suffix(path, depth))
    contexts = materialize(
        with_parent.join(parent_counts, "shorter", "left")
        .groupBy("context", "depth")
        .agg(
            F.count("*").alias("symbols"),
            F.sum(count + 1).alias("mass"),
            F.sum("count_in_parent").alias("excluded"),
        )
    )
    parents = contexts.select(
        F.col("context").alias("parent"), F.col("mass").alias("parent_mass")
    )
    parent_path = F.when(depth > 0, _path_suffix(F.col("context"), depth - 1))
    # The empty context backs off to a uniform distribution over unseen symbols.
    unseen_fraction = (
        F.greatest(ALPHABET_SIZE - F.col("symbols"), F.lit(1)) / ALPHABET_SIZE
    )
    remaining_fraction = F.coalesce(
        1 - F.col("excluded") / F.col("parent_mass"), unseen_fraction
    )
    backoff_bits = F.log2(F.col("mass") / F.col("symbols") * remaining_fraction)
    escapes = contexts.withColumn("parent", parent_path).join(parents, "parent", "left")
    symbols = ngrams.join(contexts.drop("depth"), "context")
    return symbols.select(
        path, depth, count, F.log2(F.col("mass") / count).alias("bits")
    ).union(escapes.select(-F.col("context"), depth, F.lit(None), backoff_bits))


def _compute_ngram_bits(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Compute each n-gram's `bits`, including backoff to the longest context containing its symbol."""
    depth = F.col("depth")
    suffixes = [
        _path_suffix(F.col("unit"), F.lit(n + 1)) for n in range(model.order + 1)
    ]
    paths = F.array(*suffixes, *[-F.shiftright(suffix, 8) for suffix in suffixes])
    trie_nodes = ngrams.select("unit", F.explode(paths).alias("path")).join(
        model.trie, "path", "left"
    )
    node = F.struct("depth", "bits")
    is_ngram = F.col("path") > 0
    backoff_chains = trie_nodes.groupBy("unit").agg(
        F.max(F.when(is_ngram & depth.isNotNull(), node)).alias("match"),
        F.sort_array(F.collect_list(F.when(~is_ngram, node))).alias("escapes"),
    )
    applied_escapes = F.filter(
        "escapes", lambda escape: escape["depth"] > F.nvl("match.depth", F.lit(-1))
    )
    symbol_bits = F.nvl("match.bits", F.log2(F.lit(ALPHABET_SIZE)))
    bits = F.aggregate(
        applied_escapes,
        symbol_bits,
        lambda acc, escape: acc + zero_if_null(escape["bits"]),
    )
    return backoff_chains.select("unit", bits.alias("bits"))
