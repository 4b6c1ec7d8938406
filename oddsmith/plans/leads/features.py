"""Lead ingestion and preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job, storing_job
from oddsmith.operators.cleaning import fill_constant, normalize_strings
from oddsmith.sources.delimited import NULL_TOKENS, read_csv
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import SCHEMAS, read_table

KEY, LABEL = "lead_id", "converted"
NUMERIC_FEATURES = (
    "number_of_courses_viewed",
    "annual_income",
    "interaction_count",
    "lead_score",
)
CATEGORICAL_FEATURES = ("lead_source", "industry", "employment_status", "location")


def load_labelled_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw leads with a valid 0/1 conversion label."""
    return read_table(spark, tables, "leads").filter(F.col(LABEL).isin(0, 1))


def clean_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize strings in labelled leads; fill missing strings with `NA` and numbers with 0."""
    return fill_constant(normalize_strings(load_labelled_leads(spark, tables)))


@job
def lead_cleaning(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the leads for modelling, and report how many had no valid label."""
    n_unlabelled = F.count("*") - F.count_if(F.col(LABEL).isin(0, 1))
    counts_df = read_table(spark, tables, "leads").agg(F.count("*"), n_unlabelled)
    Outputs.at(spark, output).report(
        "labels", counts_df.toDF("n_leads", "n_unlabelled")
    )
    return clean_leads(spark, tables)


@storing_job
def ingest_leads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    header: bool = True,
    infer_types: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Ingest lead CSV files from `source` into a table, normalizing headers and null tokens.

    If no field contains a line break, disable `multiline` so large files can be split across tasks.
    """
    options = {"header": header, "null_tokens": null_tokens, "multiline": multiline}
    leads_df = read_csv(
        spark, source, None if infer_types else SCHEMAS["leads"], **options
    )
    return Outputs.at(spark, output).table("leads.parquet", leads_df)
