"""Exploratory analysis of fuel efficiency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job
from oddsmith.operators.association import gram_matrix
from oddsmith.operators.distributions import raw_and_log_scales
from oddsmith.operators.histograms import density_curve
from oddsmith.operators.ordering import top_k
from oddsmith.operators.profiling import filtered_aggregate
from oddsmith.operators.stumps import best_variance_splits
from oddsmith.plans.fuel.features import (
    KEY,
    LINEAR_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    load_labelled_cars,
)


@job
def fuel_top_cars(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """List the most fuel-efficient cars per origin, with each origin's car count and mean MPG."""
    cars_df = (
        load_labelled_cars(spark, tables)
        .select("origin", KEY, TARGET)
        .filter(F.isnotnull("origin"))
    )
    origin_stats_df = cars_df.groupBy("origin").agg(
        F.count("*").alias("origin_cars"), F.avg(TARGET).alias("origin_mean_mpg")
    )
    top_cars_df = top_k(cars_df, [F.desc(TARGET), KEY], top, ["origin"])
    return top_cars_df.select("origin", "place", KEY, TARGET).join(
        origin_stats_df, "origin"
    )


@job
def fuel_origin_record(
    spark: SparkSession, tables: str, origin: str = "asia"
) -> DataFrame:
    """Return an origin's maximum MPG, ignoring case and surrounding spaces in the origin column."""
    is_from_origin = F.lower(F.trim("origin")) == origin.lower()
    return filtered_aggregate(
        load_labelled_cars(spark, tables), is_from_origin, TARGET, F.max
    )


@job
def fuel_density_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kernel density estimates of fuel efficiency on raw and log scales."""
    curves_df = density_curve(
        load_labelled_cars(spark, tables), raw_and_log_scales(TARGET)
    )
    return curves_df.withColumnRenamed("feature", "scale")


@job
def fuel_gram_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Gram matrix of the features and target, sufficient for any linear fit."""
    return gram_matrix(
        load_labelled_cars(spark, tables), LINEAR_FEATURES, TARGET, intercept=True
    )


@job
def fuel_root_split(spark: SparkSession, tables: str) -> DataFrame:
    """Find each numeric feature's exact best split and flag the root of a regression tree."""
    return best_variance_splits(
        load_labelled_cars(spark, tables), NUMERIC_FEATURES, TARGET
    )
