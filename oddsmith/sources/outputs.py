"""Write a job's tables, extracts, reports and models to its output folder."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.runtime import fresh_folder
from oddsmith.sources import files
from oddsmith.sources.delimited import read_extract, write_csv

MAX_REPORT_ROWS = 10_000
# Approximate uncompressed size of a Parquet row group for tables with wide rows.
ROW_GROUP_BYTES = 16_000_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Named outputs under one folder. A rerun overwrites only outputs with the same names."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Outputs":
        """Return outputs rooted at `folder`, defaulting to a new subfolder of the shared folder."""
        return cls(spark, folder or fresh_folder(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        row_bytes: int = 0,
    ) -> DataFrame:
        """Write a Parquet table and read it back.

        Set `row_bytes` for wide rows, such as images, to limit the row group size. Readers decode
        thousands of rows per batch regardless of row size, but never more than one row group.
        """
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        if row_bytes:
            writer.option(
                "parquet.block.row.count.limit", max(ROW_GROUP_BYTES // row_bytes, 1)
            )
        writer.parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def extract(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV extract with a header and read it back with the same schema."""
        write_csv(df, self.path(name))
        return read_extract(self.spark, self.path(name), df.schema)

    def report(self, name: str, summary_df: DataFrame) -> list[dict]:
        """Log a few summary rows, write them to `name.json` and return them."""
        rows = [
            row.asDict(recursive=True) for row in summary_df.take(MAX_REPORT_ROWS + 1)
        ]
        if len(rows) > MAX_REPORT_ROWS:
            raise ValueError(
                f"'{name}' has too many rows for a report; write it as a table"
            )
        log.info("%s: %s", name, rows)
        files.write_json_file(self.spark, self.path(f"{name}.json"), rows)
        return rows

    def text(self, name: str, content: str) -> None:
        """Write a text file."""
        files.write_bytes(self.spark, self.path(name), content.encode())
