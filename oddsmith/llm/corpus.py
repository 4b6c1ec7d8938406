"""Corpus table schemas, and column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.joins import bloom_anti_join, bloom_semi_join
from oddsmith.runtime import stored_step

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<table_name>.parquet` from `tables_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def locator() -> Column:
    """Build a compact row key from the id and a text checksum, to avoid carrying the full text.

    The key is never null and distinguishes rows with the same id unless their texts also match.
    Locators sort by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("checksum"),
    )


def select_rows_by_locator(docs: DataFrame, locators_df: DataFrame) -> DataFrame:
    """Return the matching row of `docs` for each occurrence of a `locator` in `locators_df`.

    Rows sharing a locator are deduplicated to the one whose non-text columns sort first when cast
    to a string.
    """
    non_text_cols = F.struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    # Match the join key types exactly so that the join reuses the groupBy shuffle.
    join_key = locator().cast(locators_df.schema["locator"].dataType).alias("locator")
    keyed_df = docs.select(
        join_key, F.struct("*").alias("row"), non_text_cols.cast("string").alias("rest")
    )
    deduped_df = keyed_df.groupBy("locator").agg(F.min_by("row", "rest").alias("row"))
    return deduped_df.join(
        locators_df.select("locator").hint("merge"), "locator"
    ).select("row.*")


def filter_marked_rows(
    docs: DataFrame, mark: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per kept locator. `mark` must return each row's `locator` and `kept` flag.

    Most rows are kept and have a unique locator. A Bloom filter lets those bypass the shuffle.
    """
    marks_df = _aggregate_marks_by_locator(docs, mark)
    affected_ids_df = marks_df.filter("n_rows > 1 or not kept").select("locator.doc_id")
    resolved_df = select_rows_by_locator(
        bloom_semi_join(docs, affected_ids_df, "doc_id"), marks_df.filter("kept")
    )
    return bloom_anti_join(docs, affected_ids_df, "doc_id").union(resolved_df)


@stored_step
def _aggregate_marks_by_locator(
    docs: DataFrame, mark: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    by_locator = mark(docs).groupBy("locator")
    return by_locator.agg(F.count("*").alias("n_rows"), F.max("kept").alias("kept"))
