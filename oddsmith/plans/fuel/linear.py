"""Training and model selection for linear fuel efficiency models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job
from oddsmith.models import selection
from oddsmith.models.bundle import save_model, build_training_record
from oddsmith.models.dataset import SCORE, Dataset
from oddsmith.models.encoding import Features
from oddsmith.models.evaluation import MODEL, RMSE
from oddsmith.models.least_squares import LeastSquares
from oddsmith.models.linear import coefficient_table
from oddsmith.models.training import MODEL_FOLDER
from oddsmith.operators.histograms import histogram
from oddsmith.operators.splits import SPLIT, floor_sizes
from oddsmith.plans.fuel.features import (
    KEY,
    LINEAR_FEATURES,
    TARGET,
    load_labelled_cars,
    split_cars,
)
from oddsmith.sources.outputs import Outputs

RIDGE = LeastSquares(penalize_intercept=True, require_unique=True)
OLS = LeastSquares(require_unique=True)


def _build_dataset(cars_df: DataFrame) -> Dataset:
    return Dataset(cars_df, KEY, TARGET, Features(LINEAR_FEATURES))


@job
def fuel_efficiency_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    penalty: float = 0.001,
    seed: int = 9,
) -> DataFrame:
    """Fit a ridge model on train and validation, save it, and return coefficients and test RMSE."""
    dataset = _build_dataset(split_cars(spark, tables, seed))
    learner = LeastSquares(penalty, penalize_intercept=True)
    result = selection.refit_and_test(dataset, learner, RMSE)
    model_dir = Outputs.at(spark, output).path(MODEL_FOLDER)
    save_model(
        spark,
        result.model,
        model_dir,
        build_training_record(dataset, learner, result.scores),
    )
    return coefficient_table(spark, result.model).withColumns(
        {
            "fit_rows": F.lit(dataset.size(*result.fit.on)).cast("long"),
            "test_rows": F.lit(dataset.size("test")).cast("long"),
            "test_rmse": F.lit(result.score("test", RMSE)).cast("double"),
        }
    )


@job
def fuel_imputation_comparison(
    spark: SparkSession, tables: str, column: str = "horsepower"
) -> DataFrame:
    """Compare zero imputation with training-mean imputation for a column."""
    return selection.compare_imputations(
        _build_dataset(split_cars(spark, tables)), OLS, column, RMSE
    )


@job
def fuel_prediction_histograms(
    spark: SparkSession, tables: str, column: str = "horsepower", bins: int = 50
) -> DataFrame:
    """Build training-set histograms of predicted and actual efficiency per imputation strategy."""
    dataset, fit_specs, _ = selection.build_imputation_fits(
        _build_dataset(split_cars(spark, tables)), OLS, column
    )
    _, scored_df = selection.fit_and_predict(dataset, fit_specs)
    train_df = scored_df.filter(F.col(SPLIT) == "train").dropna(subset=SCORE)
    series = {"actual": F.col(TARGET), "predicted": F.col(SCORE)}
    counts_df = histogram(train_df, series, bins, by=[MODEL])
    return counts_df.withColumnsRenamed(
        {MODEL: "strategy", "feature": "series", "n_rows": "n_cars"}
    )


@job
def fuel_ridge_sweep(
    spark: SparkSession,
    tables: str,
    penalties: Sequence[float] = (0, 0.01, 0.1, 1, 5, 10, 100),
) -> DataFrame:
    """Select the first ridge penalty with the lowest validation RMSE, rounded to two decimals."""
    dataset = _build_dataset(split_cars(spark, tables))
    results_df = selection.grid_search(
        dataset, RIDGE, {"penalty": penalties}, RMSE, decimals=2
    )
    return results_df.selectExpr("penalty as r", "val_rmse", "is_best")


@job
def fuel_seed_stability(spark: SparkSession, tables: str, seeds: int = 10) -> DataFrame:
    """Measure how validation RMSE varies across split seeds."""
    dataset = _build_dataset(load_labelled_cars(spark, tables))
    return selection.seed_stability(dataset, OLS, range(seeds), floor_sizes, RMSE)
