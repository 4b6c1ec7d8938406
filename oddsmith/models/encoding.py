"""Feature encoding: numeric columns pass through and categorical columns are one-hot encoded."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import nested_literal, known, zero_if_null
from oddsmith.operators.cleaning import column_roles
from oddsmith.operators.reshaping import stack

FEATURES_COLUMN = "features"
# The vocabulary is part of the model and is sent to every task, so its size must be bounded.
MAX_INDICATORS = 1_000_000


@dataclass(frozen=True)
class Features:
    """A model's input columns."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, label: str, exclude: Sequence[str]) -> "Features":
        """Infer features from the column types, skipping the label and excluded columns."""
        roles = column_roles(df, label, exclude)
        feature_roles = ("numeric", "categorical")
        return cls(
            *(
                tuple(name for name in roles if roles[name] == role)
                for role in feature_roles
            )
        )

    @classmethod
    def union(cls, feature_sets: Sequence["Features"]) -> "Features":
        """Merge the feature sets, deduplicating columns."""
        return cls(
            tuple(
                dict.fromkeys(
                    name for features in feature_sets for name in features.numeric
                )
            ),
            tuple(
                dict.fromkeys(
                    name for features in feature_sets for name in features.categorical
                )
            ),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """Numeric columns, then categorical ones."""
        return self.numeric + self.categorical

    def without(self, column: str) -> "Features":
        """Return a copy without the given column."""
        groups = (self.numeric, self.categorical)
        return Features(
            *(tuple(name for name in group if name != column) for group in groups)
        )


@dataclass(frozen=True)
class Encoder:
    """A fixed layout of encoded features, sorted by name in code point order.

    Missing numeric values are encoded as 0. Each of a column's sorted `categories` gets a one-hot
    indicator named `column=value`; null and unseen values are encoded as all zeros.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def from_names(cls, names: Iterable[str]) -> "Encoder":
        """Reconstruct an encoder from its encoded feature names."""
        numeric, categories = [], {}
        for column, is_indicator, value in (
            name.partition("=") for name in sorted(names)
        ):
            if is_indicator:
                categories.setdefault(column, []).append(value)
            else:
                numeric.append(column)
        return cls(numeric, categories)

    @classmethod
    def union(cls, encoders: Sequence["Encoder"]) -> "Encoder":
        """Merge the encoders into one that covers all their features."""
        features = Features.union([encoder.features for encoder in encoders])
        categories = {
            column: sorted(
                {value for e in encoders for value in e.categories.get(column, ())}
            )
            for column in features.categorical
        }
        return cls(features.numeric, categories)

    @property
    def features(self) -> Features:
        """The encoder's input columns."""
        return Features(tuple(self.numeric), tuple(self.categories))

    @cached_property
    def names(self) -> list[str]:
        """The encoded feature names, in feature vector order."""
        pairs = (
            (column, value)
            for column, values in self.categories.items()
            for value in values
        )
        return sorted(
            [*self.numeric, *(f"{column}={value}" for column, value in pairs)]
        )

    @cached_property
    def positions(self) -> dict[str, int]:
        """A mapping from encoded feature name to position in the feature vector."""
        return {name: position for position, name in enumerate(self.names)}

    def only(self, features: Features) -> "Encoder":
        """Return an encoder restricted to the given features."""
        categories = {
            column: self.categories[column] for column in features.categorical
        }
        return Encoder(features.numeric, categories)

    def entries(self, df: DataFrame) -> tuple[DataFrame, list[tuple[Column, Column]]]:
        """Return the indexed DataFrame and (position, value) expressions for each feature column.

        The value is null for a missing numeric value. The position is null if no indicator is set.
        """
        entries = [
            (F.lit(self.positions[name]), _as_double(df, name)) for name in self.numeric
        ]
        for column, values in self._seen.items():
            index = F.col(_index_column_name(column))
            offset = self.positions[f"{column}={values[0]}"]
            entries.append(
                (F.when(index < len(values), index.cast("int") + offset), F.lit(1.0))
            )
        return self._indexed(df), entries

    @cached_property
    def sources(self) -> np.ndarray:
        """Each encoded feature's index in a packed row and its category index (-1 if numeric)."""
        sources = np.full((len(self.names), 2), -1)
        sources[[self.positions[name] for name in self.numeric], 0] = range(
            len(self.numeric)
        )
        for packed_index, (column, values) in enumerate(
            self._seen.items(), start=len(self.numeric)
        ):
            column_sources = sources[self.positions[f"{column}={values[0]}"] :][
                : len(values)
            ]
            column_sources[:, 0], column_sources[:, 1] = packed_index, range(
                len(values)
            )
        return sources

    def pack(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the indexed DataFrame and an array column of numeric values and category indexes.

        The array uses single precision to drop the low-order digits of means and sums, which depend
        on summation order and would make trees nondeterministic across runs.
        """
        names = (*self.numeric, *map(_index_column_name, self._seen))
        return self._indexed(df), F.array(
            *(F.col(name).cast("float") for name in names)
        )

    def vectorize(self, df: DataFrame, output_col: str = FEATURES_COLUMN) -> DataFrame:
        """Add a sparse or dense feature vector column for MLlib."""
        input_cols = {column: f"_number_{column}" for column in self.numeric}
        numeric_exprs = {
            input_cols[column]: zero_if_null(_as_double(df, column))
            for column in self.numeric
        }
        encoded_df = self._indexed(df).withColumns(numeric_exprs)
        if self._seen:
            indicator_cols = {
                f"{column}=": f"_indicators_{column}" for column in self._seen
            }
            one_hot = OneHotEncoder(
                inputCols=list(map(_index_column_name, self._seen)),
                outputCols=list(indicator_cols.values()),
                dropLast=True,
            )
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
            input_cols |= indicator_cols
        assembler = VectorAssembler(
            inputCols=[input_cols[k] for k in sorted(input_cols)], outputCol=output_col
        )
        # Strip attribute types so that trees treat indicators as continuous and split on a threshold.
        untyped_vector = F.col(output_col).alias(
            output_col, metadata={"ml_attr": {"num_attrs": len(self.names)}}
        )
        return assembler.transform(encoded_df).select(*df.columns, untyped_vector)

    @property
    def _seen(self) -> dict[str, Sequence[str]]:
        return {column: values for column, values in self.categories.items() if values}

    def _indexed(self, df: DataFrame) -> DataFrame:
        """Add category index columns. Unseen values get the index after the last category."""
        if not self._seen:
            return df
        labels = [list(values) for values in self._seen.values()]
        index_cols = list(map(_index_column_name, self._seen))
        indexer = StringIndexerModel.from_arrays_of_labels(
            labels, list(self._seen), index_cols, "keep"
        )
        # The indexer pads all label lists to the longest, so clamp the index of unseen values.
        index_exprs = (
            F.least(name, F.lit(n)).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": n + 1}}
            )
            for name, n in zip(index_cols, map(len, labels))
        )
        return indexer.transform(df).select(*df.columns, *index_exprs)


def _index_column_name(column: str) -> str:
    return f"_index_{column}"


def _as_double(df: DataFrame, name: str) -> Column:
    return known(df, name).cast("double")


def unpack(packed: pa.ListArray) -> np.ndarray:
    """Convert packed rows to a matrix, replacing missing and non-finite values with 0."""
    values = packed.flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, 0).reshape(len(packed), -1)


def fit_encoders(
    df: DataFrame, features: Features, selections: Sequence[Column]
) -> list[Encoder]:
    """Fit one encoder per row filter in a single scan, using the categories in the matching rows."""
    category_rows = []
    if features.categorical:
        flags = {f"_in{i}": selection for i, selection in enumerate(selections)}
        unpivoted_df = stack(
            df.withColumns(flags), features.categorical, "string", list(flags)
        )
        category_rows = (
            unpivoted_df.filter(
                F.isnotnull("value") & F.array_contains(F.array(*flags), True)
            )
            .groupBy("feature", "value")
            .agg(F.array(*map(F.bool_or, flags)))
            .take(MAX_INDICATORS + 1)
        )
    if len(category_rows) > MAX_INDICATORS:
        raise ValueError(
            f"{features.categorical} hold over {MAX_INDICATORS} different values"
        )

    vocabularies = [{column: [] for column in features.categorical} for _ in selections]
    for column, value, selected in sorted(category_rows):
        for vocabulary, is_selected in zip(vocabularies, selected):
            if is_selected:
                vocabulary[column].append(value)
    return [Encoder(features.numeric, vocabulary) for vocabulary in vocabularies]


def encode_features(
    df: DataFrame, encoder: Encoder, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and non-zero encoded feature, with its index, name and value."""
    indexed_df, entries = encoder.entries(df)
    entry_structs = (
        F.struct(index.alias("feature_index"), value.alias("feature_value"))
        for index, value in entries
    )
    feature_name = F.get(
        nested_literal(encoder.names, "array<string>"), "feature_index"
    )
    return (
        indexed_df.select(*keep_cols, F.inline(F.array(*entry_structs)))
        .filter(F.isnotnull("feature_index") & (F.col("feature_value") != 0))
        .select(
            *keep_cols, "feature_index", feature_name.alias("feature"), "feature_value"
        )
    )
