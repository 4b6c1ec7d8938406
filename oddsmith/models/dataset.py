"""Training datasets and the common interfaces for learners and models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.models.encoding import Encoder, Features, fit_encoders
from oddsmith.operators.splits import SPLIT
from oddsmith.runtime import concurrently

SCORE = "score"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Rows with a unique key, a label, features and a `split`. Training scans them repeatedly."""

    rows: DataFrame
    key: str
    label: str
    features: Features
    _prepared: dict | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        if leaked := {self.key, self.label} & set(self.features.columns):
            raise ValueError(
                f"The key and the label cannot be features: {sorted(leaked)}"
            )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of rows in each non-empty split."""
        return dict(self.rows.groupBy(SPLIT).count().collect())

    def size(self, *splits: str) -> int:
        """Return the total row count of the given splits."""
        return sum(self.sizes.get(split, 0) for split in splits)

    def for_search(self) -> "Dataset":
        """Return a copy of the dataset that caches encoders and bins across fits."""
        search_data = replace(self)
        object.__setattr__(search_data, "_prepared", {})
        return search_data

    def prepared(self, key: tuple, prepare: Callable):
        """Return the result of `prepare`, memoized by key if the dataset came from `for_search`."""
        if self._prepared is None:
            return prepare()
        if key not in self._prepared:
            self._prepared[key] = prepare()
        return self._prepared[key]


class Model(Protocol):
    """A fitted model: an encoder and the logic for scoring encoded features."""

    encoder: Encoder

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `SCORE`: a probability for a classifier, the predicted value for a regressor."""


@dataclass(frozen=True)
class Untrained:
    """Fallback that returns null scores when no model can be fitted, e.g. if a class is absent."""

    encoder: Encoder

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a null `SCORE`."""
        return df.withColumn(SCORE, F.lit(None).cast("double"))


@dataclass(frozen=True)
class Fit:
    """Specification of one fit: the learner, its features, and the training and evaluation splits."""

    learner: "Learner"
    features: Features
    on: tuple[str, ...] = ("train",)
    judged_on: tuple[str, ...] = field(default=("val",), compare=False)
    split_column: str = SPLIT

    @property
    def selection(self) -> tuple[str, tuple[str, ...]]:
        """The grouping key for specs that use the same training rows."""
        return self.split_column, self.on

    def learns_from(self) -> Column:
        """Return the filter condition that selects the training rows."""
        return F.col(self.split_column).isin(*self.on)


@dataclass(frozen=True)
class Learner:
    """Base class for training algorithms. Subclasses declare their hyperparameters as fields."""

    def fit(self, data: Dataset, spec: Fit, encoder: Encoder) -> Model:
        """Fit one model."""
        raise NotImplementedError

    @property
    def kind(self) -> tuple:
        """The grouping key for learners that can be fitted together."""
        return type(self), getattr(self, "solver", None)

    @classmethod
    def fit_together(
        cls, data: Dataset, encoders: Mapping[Fit, Encoder]
    ) -> list[Model]:
        """Fit several models of this kind as concurrent jobs. Subclasses may share passes instead."""
        return concurrently(
            data.spark,
            lambda spec: spec.learner.fit(data, spec, encoders[spec]),
            encoders,
        )

    def with_settings(self, **settings: object) -> "Learner":
        """Return a copy of the learner with the given settings overridden."""
        return replace(self, **settings)


def fit_models(data: Dataset, specs: Sequence[Fit]) -> list[Model]:
    """Fit a model and its encoder on each spec's training rows. Duplicate specs are fitted once."""
    unique_specs = list(dict.fromkeys(specs))
    train_filters = {spec.selection: spec.learns_from() for spec in unique_specs}
    all_features = Features.union([spec.features for spec in unique_specs])
    build_encoders = partial(
        fit_encoders, data.rows, all_features, list(train_filters.values())
    )
    fitted_encoders = dict(
        zip(
            train_filters,
            data.prepared(("encoders", all_features, *train_filters), build_encoders),
        )
    )

    def fit_group(kind: tuple) -> dict[Fit, Model]:
        group_specs = [spec for spec in unique_specs if spec.learner.kind == kind]
        encoders = {
            spec: fitted_encoders[spec.selection].only(spec.features)
            for spec in group_specs
        }
        return dict(
            zip(group_specs, group_specs[0].learner.fit_together(data, encoders))
        )

    kinds = dict.fromkeys(spec.learner.kind for spec in unique_specs)
    groups = concurrently(data.spark, fit_group, kinds)
    models = {spec: model for group in groups for spec, model in group.items()}
    return [models[spec] for spec in specs]


def fit_model(
    data: Dataset, learner: Learner, train_splits: Sequence[str] = ("train",)
) -> Model:
    """Fit one model on the given splits."""
    return fit_models(data, [Fit(learner, data.features, tuple(train_splits))])[0]


def assign_all_to_train(df: DataFrame) -> DataFrame:
    """Assign all rows to the train split, for models that are fitted only for inspection."""
    return df.withColumn(SPLIT, F.lit("train"))
