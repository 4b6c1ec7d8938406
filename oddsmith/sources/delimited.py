"""CSV I/O: ingestion of messy external files, and extracts that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from oddsmith.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from oddsmith.operators.cleaning import normalized_names
from oddsmith.runtime import small_frame
from oddsmith.sources import files

# Strings that represent null in files from other tools.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Nulls are written as empty fields and empty strings as "". The default `nullValue` would read
# both as null.
_NULL_SENTINEL = "\0null"
_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": _NULL_SENTINEL}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    header: bool = True,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files into a typed DataFrame with normalized column names.

    Header names are lower-cased, with underscores for spaces, and matched to `schema` by name.
    Without a header, columns are matched by position; without a schema, types are inferred from
    all rows. Multiline files are not splittable, so pass `multiline=False` for very large files
    that have no line breaks inside fields.

    Unquoted empty fields and values in `null_tokens` are read as null. The default `NULL_TOKENS`
    also apply to columns that the schema does not declare as strings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = _READ_OPTIONS | {"multiLine": multiline}
    raw_names = _read_header(spark, path, options) if header else None
    if raw_names is None and schema is None:
        raise ValueError(f"{path} has no header, so it needs a schema")
    if raw_names is None and header:
        return small_frame(spark, [], schema)

    raw_names = raw_names or schema.names
    names = [name or f"column_{index}" for index, name in enumerate(raw_names)]
    names = normalized_names(names) if header else names
    string_schema = StructType(
        [StructField(name or _NULL_SENTINEL, StringType()) for name in raw_names]
    )
    reader = spark.read.options(**options, header=header, enforceSchema=False).schema(
        string_schema
    )
    cols = (_nullify_tokens(_column(name), null_tokens) for name in names)
    string_df = reader.csv(path).toDF(*names).select(*cols).toDF(*names)

    schema = schema or _infer_schema(string_df)
    if missing_cols := [name for name in schema.names if name not in names]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return string_df.select(
        *(_cast_text(_column(f.name), f.dataType).alias(f.name) for f in schema)
    )


def _column(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in `name` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _read_header(spark: SparkSession, path: str, options: dict) -> list[str] | None:
    """Read the raw header row. Spark's own header handling would rename duplicate columns."""
    header_row = spark.read.options(**options).csv(path).first()
    return header_row and [name or "" for name in header_row]


def _nullify_tokens(col: Column, tokens: Sequence[str]) -> Column:
    return F.when(~col.isin(list(tokens)), col)


def _cast_text(col: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StringType):
        col = _nullify_tokens(col, NULL_TOKENS)
    if isinstance(data_type, IntegralType):
        # Tools that represent missing values as NaN write integers as floats, e.g. 3.0.
        col = F.regexp_replace(col, r"\.0*\z", "")
    return col.cast(data_type)


def _infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that can represent all values of each string column."""
    checks = {
        LongType(): lambda col: col.rlike(INTEGER_PATTERN)
        & col.try_cast("long").isNotNull(),
        DoubleType(): lambda col: col.rlike(DECIMAL_PATTERN),
        BooleanType(): lambda col: col.rlike(r"\A(?i:true|false)\z"),
    }

    def check_types(col: Column) -> Column:
        return F.array(
            *(F.every(F.when(col.isNotNull(), check(col))) for check in checks.values())
        )

    row = df.agg(*(check_types(_column(name)) for name in df.columns)).first()
    types = (
        next((t for t, passed in zip(checks, results) if passed), StringType())
        for results in row
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(df.columns, types)]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, overwriting any existing extract at `path`."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, header=True, lineSep="\n").csv(
        path
    )


def read_extract(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a `write_csv` extract with the given schema, keeping empty strings distinct from nulls."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is no extract at {path}; run its features job first"
        )
    options = _READ_OPTIONS | {"multiLine": True, "lineSep": "\n"}
    return (
        spark.read.options(**options, header=True, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
