"""Load cars with a known fuel efficiency and impute missing feature values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null
from oddsmith.jobs import job
from oddsmith.operators.cleaning import impute_mean, impute_mode
from oddsmith.operators.derived import log_transform
from oddsmith.operators.distributions import mode_fill_effect
from oddsmith.operators.splits import SPLIT, floor_sizes, random_split
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

KEY, TARGET = "car_id", "fuel_efficiency_mpg"
LINEAR_FEATURES = ("engine_displacement", "horsepower", "vehicle_weight", "model_year")
NUMERIC_FEATURES = (*LINEAR_FEATURES, "acceleration")
CATEGORICAL_FEATURES = ("origin", "fuel_type")
NULLABLE_FEATURES = ("horsepower", "acceleration")
SPLIT_SEED = 42


def load_labelled_cars(spark: SparkSession, tables: str) -> DataFrame:
    """Load cars with a finite, non-null fuel efficiency."""
    return read_table(spark, tables, "cars").filter(finite_or_null(TARGET).isNotNull())


def split_cars(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split the labelled cars 60/20/20, rounding validation and test sizes down."""
    return random_split(load_labelled_cars(spark, tables), KEY, seed, floor_sizes)


@job
def car_mode_imputation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute missing values with the mode, write the table and report the effect on medians."""
    cars_df = read_table(spark, tables, "cars")
    Outputs.at(spark, output).table(
        "filled_cars", impute_mode(cars_df, NULLABLE_FEATURES)
    )
    return mode_fill_effect(cars_df, NULLABLE_FEATURES)


@job
def car_model_table(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare cars for a linear model: split, impute with train means, log-transform the target."""
    cars_df = split_cars(spark, tables).select(KEY, SPLIT, *NUMERIC_FEATURES, TARGET)
    imputed_df = impute_mean(cars_df, NUMERIC_FEATURES, fit_on=F.col(SPLIT) == "train")
    return log_transform(imputed_df, [TARGET]).withColumnRenamed(
        TARGET, "log_efficiency"
    )
