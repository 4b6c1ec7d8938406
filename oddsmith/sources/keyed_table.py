"""A merge-on-read Parquet table whose upsert cost scales with the changes, not the table size."""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.operators.reshaping import union_all
from oddsmith.runtime import cached, small_frame
from oddsmith.sources import files

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, supporting a single writer and concurrent readers.

    Each upsert writes a numbered *layer*, and reads return each key's row from the latest layer
    that contains it. As in an LSM tree, recent layers of similar or smaller size are compacted into
    the new one, so there are O(log n) layers and each row is rewritten O(log n) times. Files are
    immutable: a layer becomes visible once its commit file, which lists the active layers and their
    row counts, is fully written.

    An optional `partition` column enables partition pruning. Its value must never change for a
    given key.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    keys: Sequence[str]
    partition: str | None = None

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first upsert."""
        layer_dfs = list(map(self._layer, self._current_layers()))
        return self._newest(layer_dfs or [small_frame(self.spark, [], self.schema)])

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same keys. This is idempotent."""
        layers = self._current_layers()
        name = f"{int(max(self._folders(), default=0)) + 1:09d}"
        with cached(updates_df):
            if not (row_count := updates_df.count()):
                return
            dfs_to_compact = [updates_df]
            while layers and layers[max(layers)].bit_length() <= row_count.bit_length():
                dfs_to_compact.insert(0, self._layer(max(layers)))
                row_count += layers.pop(max(layers))
            compacted_df = self._newest(dfs_to_compact).hint(
                "rebalance", *self._partitions
            )
            compacted_df.write.partitionBy(*self._partitions).parquet(
                f"{self.path}/{name}"
            )
        layers[name] = (
            self._layer(name).count() if len(dfs_to_compact) > 1 else row_count
        )
        files.write_json_file(self.spark, f"{self.path}/{name}/{_COMMIT_FILE}", layers)

    def superseded(self) -> list[str]:
        """Return layer paths that new readers no longer need and the table's owner may expire."""
        active_layers = self._current_layers()
        older_layers = (
            name for name in self._folders() if name < max(active_layers, default="")
        )
        return [
            f"{self.path}/{name}" for name in older_layers if name not in active_layers
        ]

    @property
    def _partitions(self) -> list[str]:
        return [self.partition] if self.partition else []

    def _folders(self) -> list[str]:
        if not files.exists(self.spark, self.path):
            return []
        return [
            name
            for name in files.list_subfolders(self.spark, self.path)
            if name.isdigit()
        ]

    def _current_layers(self) -> dict[str, int]:
        for name in reversed(self._folders()):
            with suppress(FileNotFoundError, json.JSONDecodeError):
                return files.read_json_file(
                    self.spark, f"{self.path}/{name}/{_COMMIT_FILE}"
                )
        return {}

    def _layer(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def _newest(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        cols = layer_dfs[0].columns
        keys = list(dict.fromkeys([*self.keys, *self._partitions]))
        union_df = union_all(
            [df.withColumn("_age", F.lit(-i)) for i, df in enumerate(layer_dfs)]
        )
        latest = F.min_by(
            F.struct(*[name for name in cols if name not in keys]), "_age"
        )
        return (
            union_df.groupBy(*keys)
            .agg(latest.alias("_row"))
            .select(*keys, "_row.*")
            .select(cols)
        )
