"""Read and parse JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.functions.records import is_json_object


def parse_json_records(
    df: DataFrame, schema: str | StructType, json_col: str = "body"
) -> DataFrame:
    """Parse `json_col` into the schema's fields and add a `malformed` flag.

    Rows that are not a single JSON object are kept with null fields so they can be rejected later.
    """
    flagged_df = df.withColumn("malformed", ~is_json_object(json_col))
    parsed_fields = F.when(~F.col("malformed"), F.from_json(json_col, schema))
    return flagged_df.withColumn("_fields", parsed_fields).select(
        *flagged_df.columns, "_fields.*"
    )


def read_json_records(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read JSON Lines into typed columns, along with the raw `body` and a `malformed` flag."""
    return parse_json_records(
        spark.read.text(path).select(F.col("value").alias("body")), schema
    )
