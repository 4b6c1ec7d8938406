"""Queries that run each corpus operator on a directory of tables with its production settings.

The results have one row per document or page, with digests in place of large values, so that two
runs can be compared and a corpus audited without storing it twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import nested_literal, finite_or_null
from oddsmith.llm.byte_bpe import broadcast_vocabulary, encode_and_decode
from oddsmith.llm.corpus import in_fold, read_corpus, text_or_empty
from oddsmith.llm.exact_dedup import mark_exact_duplicates
from oddsmith.llm.interleaving import interleave
from oddsmith.llm.jaccard_join import find_near_duplicate_groups
from oddsmith.llm.mixing import assign_cyclic_weights, mix_sources
from oddsmith.llm.paragraph_sketch import fingerprint
from oddsmith.llm.periodic_runs import find_periodic_runs
from oddsmith.llm.personal_data import find_personal_data, fit_span_classifier
from oddsmith.llm.ppm import compute_code_lengths, train_ppm
from oddsmith.llm.quality import fit_quality_classifier, score_quality
from oddsmith.llm.reputation import Rule, fit_reputation, classify_urls, url_path
from oddsmith.llm.span_candidates import STRICT_PATTERNS
from oddsmith.llm.toxicity import fit_toxicity, score_toxicity
from oddsmith.llm.unigram import compute_unigram_scores
from oddsmith.llm.whitening import fit_whitening, compute_whitening_error, whiten
from oddsmith.operators.joins import join_lookup

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
NUM_SHARDS = 16
MIN_QUALITY = 0.3
WEIGHT_CYCLE = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
GRID_STEPS, COMPONENTS = 256, 4


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the personal data (PII) in each document as `kind:start:end` spans.

    The counts and the digest cover only strict pattern matches; `spans` also includes those
    detected by the weakly supervised classifier.
    """
    docs = read_corpus(spark, tables)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*STRICT_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page takes the label of the document whose id is the last number in its path. It is labelled
    bad if that document is low quality or toxic.
    """
    pages = read_corpus(spark, tables, "pages").select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_corpus(spark, tables, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = F.regexp_extract(url_path(), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1).try_cast(
        "long"
    )
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna(subset="doc_id")
    reputation = fit_reputation(join_lookup(url_doc_ids, labels, ["doc_id"]))
    return classify_urls(pages, reputation, URL_RULES).drop("url")


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to slots in 16 shards with equal row counts, stratified by source."""
    docs = read_corpus(spark, tables).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return interleave(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus(spark, tables)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def token_round_trip(
    spark: SparkSession, tables: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded = encode_and_decode(
        read_corpus(spark, tables), broadcast_vocabulary(spark, rank_file)
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on six of seven folds; the remaining fold is flagged as `held_out`.
    """
    docs = read_corpus(spark, tables)
    held_out = in_fold(2, of=7)
    train_docs = docs.filter(~held_out)
    unigram = compute_unigram_scores(docs, train_docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = compute_code_lengths(docs, train_ppm(train_docs))
    return join_lookup(scores, unigram.dropDuplicates(["locator"]), ["locator"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.75 on 5-word shingles."""
    groups = find_near_duplicate_groups(read_corpus(spark, tables))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's paragraph sketch, which `diff_fingerprints` uses to detect edits."""
    return read_corpus(spark, tables).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the classifier training labels, holding out one of five folds."""
    return read_corpus(spark, tables, "labels").filter(~in_fold(0, of=5))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_corpus(spark, tables)
    return score_quality(
        docs, fit_quality_classifier(docs, read_training_labels(spark, tables))
    ).select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    docs = read_corpus(spark, tables)
    mixture = mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), shards=NUM_SHARDS
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_corpus(spark, tables)
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, tables))
    ).select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    fields = ("start", "length", "period")
    lines = F.transform(
        "runs", lambda r: F.format_string("%s,%s,%s\n", *map(r.getField, fields))
    )
    return find_periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in fields],
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def periodic_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document's periodic runs and count words repeated after the first period."""
    return summarize_periodic_runs(read_corpus(spark, tables))
