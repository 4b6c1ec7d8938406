"""Detect personal data (PII) using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-
maximisation uses their agreement to estimate each labeler's reliability, and from that the
probability that each candidate is personal data. These soft labels train a classifier on span shape
and context features. Its score is combined with the weighted votes, or used alone when all labelers
abstain.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.llm.batches import with_computed_columns
from oddsmith.llm.corpus import text_or_empty
from oddsmith.llm.label_model import (
    estimate_reliabilities,
    fit_soft_logistic,
    logit,
    sigmoid,
)
from oddsmith.llm.span_candidates import (
    KINDS,
    STRICT_PATTERNS,
    Span,
    find_candidate_spans,
)
from oddsmith.llm.span_labelers import LABELERS, Labeler, Mention, build_mention
from oddsmith.runtime import materialize

N_WEIGHTS = 1 << 14
# Limits the vote patterns collected to the driver: up to 3 ** len(labelers) per kind.
MAX_LABELERS = 10
# Caps the log-odds contributed by span features, so one reliable labeler can override them and the
# few real names in a corpus are not missed among its many other capitalised words.
MAX_SAMPLING_FACTOR = 1.5

_CANDIDATES_SCHEMA = "found array<struct<kind: int, start: int, votes: array<byte>, features: array<int>>>"
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted span model: `labelers`, their estimated `accuracies`, and feature `weights`."""

    labelers: Sequence[Labeler]
    accuracies: np.ndarray
    weights: np.ndarray

    def probability(self, votes: Sequence[int], features: Sequence[int]) -> float:
        """Return the probability that a candidate span is personal data."""
        feature_log_odds = (
            self.weights[features].sum().clip(-MAX_SAMPLING_FACTOR, MAX_SAMPLING_FACTOR)
        )
        return float(sigmoid(feature_log_odds + logit(self.accuracies) @ votes))


def fit_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, max_examples: int = 100_000
) -> SpanClassifier:
    """Fit a span classifier on candidates from the full text of every document.

    Labeler reliabilities are estimated from the votes on all candidates. The classifier is fitted
    on a hash-based sample of at most `max_examples`. With no candidates, the priors are unchanged.
    """
    if not 0 < len(labelers) <= MAX_LABELERS:
        raise ValueError(f"There must be 1 to {MAX_LABELERS} labelers")

    def label_batch(texts: pa.Array) -> tuple:
        labeled_docs = (_label_candidates(text, labelers) for text in texts.to_pylist())
        return (
            [
                [(KINDS.index(s.kind), s.start, *evidence) for s, *evidence in doc]
                for doc in labeled_docs
            ],
        )

    with_candidates = with_computed_columns(
        docs.select("doc_id", "text"),
        _valid_utf8_text(),
        label_batch,
        _CANDIDATES_SCHEMA,
    )
    candidates = materialize(
        with_candidates.select("doc_id", F.inline_outer("found"))
    ).dropna(subset="kind")

    patterns = (
        candidates.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
    )
    counts = patterns["count"].to_numpy()
    reliabilities = estimate_reliabilities(
        patterns["kind"].to_numpy(),
        _lists_to_matrix(patterns["votes"], len(labelers)),
        counts,
        len(KINDS),
    )
    sampled_df = candidates.withColumn(
        "draw", seeded_uniform("spans", "doc_id", "start", "features")
    )
    sampled_df = sampled_df.filter(F.col("draw") * int(counts.sum()) < max_examples)
    sample = sampled_df.orderBy("draw").limit(max_examples).toArrow()
    votes = _lists_to_matrix(sample["votes"], len(labelers))
    # Candidates with no positive votes serve as negative examples.
    targets = reliabilities.posterior(sample["kind"].to_numpy(), votes) * (
        votes > 0
    ).any(axis=1)
    features = _lists_to_matrix(
        sample["features"], len(_extract_features(Mention("name", "", [], [], [])))
    )
    weights = fit_soft_logistic(features, targets, N_WEIGHTS)
    return SpanClassifier(labelers, reliabilities.accuracies, weights)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.5
) -> DataFrame:
    """Add the detected `spans` (`kind`, `start`, `end`, `probability`), ordered by kind and start.

    Valid emails, IP addresses, card numbers and international phone numbers are always included,
    with probability 1. The classifier adds spans of other kinds unless they overlap an accepted span
    with a higher probability. Offsets are in code points. A null or empty text has no spans, and
    identical texts get identical spans. Texts are never truncated, an existing `spans` column is
    replaced, and empty input gives empty output.
    """

    def detect_spans(text: str) -> list[tuple]:
        scored = [
            (
                (
                    1.0
                    if span.kind in STRICT_PATTERNS
                    else classifier.probability(*evidence)
                ),
                span,
            )
            for span, *evidence in _label_candidates(text, classifier.labelers)
        ]
        covered, accepted = bytearray(len(text)), set()
        for probability, span in sorted(scored, key=lambda item: -item[0]):
            is_disjoint = covered.find(1, span.start, span.end) < 0
            if span.kind in STRICT_PATTERNS or (
                is_disjoint and probability > min_probability
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted.add(span)
        return [
            (*span, probability) for probability, span in scored if span in accepted
        ]

    def process_batch(texts: pa.Array) -> tuple:
        return (list(map(detect_spans, texts.to_pylist())),)

    return with_computed_columns(docs, _valid_utf8_text(), process_batch, _SPANS_SCHEMA)


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with its kind in brackets. A null text stays null.

    Overlapping spans are merged and take the kind of the first span.
    """

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans or [], key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return text and "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
            pa.string(),
        )

    redact_udf = F.arrow_udf(redact_batch, "string")
    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text"), "spans"))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _label_candidates(
    text: str, labelers: Sequence[Labeler]
) -> Iterator[tuple[Span, list, list]]:
    for span in find_candidate_spans(text):
        mention = build_mention(text, span)
        yield span, [labeler(mention) for labeler in labelers], _extract_features(
            mention
        )


def _extract_features(mention: Mention) -> list[int]:
    """Return hashed feature indices: kind alone, and crossed with shape, length and adjacent words."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", mention.value))
    feature_values = [
        "",
        shape,
        len(mention.value) // 2,
        mention.before[-1:],
        mention.after[:1],
    ]
    feature_keys = (
        f"{mention.kind} {i} {value}" for i, value in enumerate(feature_values)
    )
    return [crc32(key.encode()) % N_WEIGHTS for key in feature_keys]


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        lists.combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, width)
    )
