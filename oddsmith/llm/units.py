"""Count text units, such as words or byte n-grams, and sum per-unit values for each document.

The unit table grows with the corpus, so only a bounded number of the most frequent units are
broadcast and looked up map-side. All other occurrences are joined against the table. The limit does
not change the result; it only moves work between the two paths and keeps frequent units out of the
join. Units that are frequent only in the input documents are salted across all join tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import zero_if_null
from oddsmith.llm.batches import row_sizes, slice_by_size, with_computed_columns
from oddsmith.llm.corpus import locator, text_or_empty
from oddsmith.runtime import materialize, shuffle_partitions, stored_step

MAX_BROADCAST_UNITS = 500_000
MAX_BROADCAST_UNIT_BYTES = 24
# Above this many buffered rows, a task merges its partial counts. It flushes them if the merged
# result still exceeds half the limit.
MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class Tokenizer:
    """A function that splits each text into a non-empty list of units, and their Spark type."""

    split: Callable[[pa.Array], pa.ListArray]
    data_type: str


@stored_step
def count_units(docs: DataFrame, units: Tokenizer) -> DataFrame:
    """Return each distinct `unit` and its `count` across the full text of all documents."""
    tokenize = units.split

    def merge_counts(counts: Sequence[pa.Table]) -> pa.Table:
        by_unit = pa.concat_tables(counts).group_by("unit", use_threads=False)
        return by_unit.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (batch[0] for batch in batches):
            for chunk in slice_by_size(row_sizes(texts)):
                counts = pc.value_counts(tokenize(texts[chunk]).values).flatten()
                buffer.append(pa.table(counts, ["unit", "count"]))
                if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, f"unit {units.data_type}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


@stored_step
def sum_over_units(
    docs: DataFrame,
    units: Tokenizer,
    counts: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return each row's `locator`, unit count `n_units`, and the sum of each value over its units.

    `with_values` adds double-typed value columns to any DataFrame with a `unit` column. `counts`
    determines which units are frequent enough to broadcast.
    """
    lookup = (
        with_values(_get_most_frequent_units(counts, broadcast_units))
        .toArrow()
        .combine_chunks()
    )
    value_cols = lookup.drop_columns("unit").column_names
    tokenize = units.split
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def sum_frequent_units(texts: pa.Array) -> tuple:
        table = broadcast_lookup.value
        tokens = tokenize(texts)
        offsets = tokens.offsets.to_numpy()
        indices = (
            pc.index_in(tokens.values, table["unit"]).fill_null(len(table)).to_numpy()
        )
        misses = np.flatnonzero(indices == len(table))
        unmatched = pa.ListArray.from_arrays(
            misses.searchsorted(offsets), tokens.values.take(misses)
        )
        values = (np.append(table[c].to_numpy(), 0.0)[indices] for c in value_cols)
        return (
            np.diff(offsets),
            unmatched,
            *(np.add.reduceat(v, offsets[:-1]) for v in values),
        )

    fields = [
        "n_units long",
        f"rest array<{units.data_type}>",
        *(f"{c} double" for c in value_cols),
    ]
    rows = docs.select(locator().alias("locator"), "text")
    rows = with_computed_columns(
        rows, text_or_empty(), sum_frequent_units, ", ".join(fields)
    ).drop("text")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    broadcast_lookup.destroy()

    occurrences, keys = salt_skewed_units(
        rows.select("row", F.posexplode("rest").alias("at", "unit"))
    )
    joined = occurrences.join(with_values(keys), ["unit", "salt"])
    joined = joined.groupBy("row").agg(
        F.struct(*[F.sum(c).alias(c) for c in value_cols]).alias("joined")
    )
    totals = [(F.col(c) + zero_if_null(f"joined.{c}")).alias(c) for c in value_cols]
    return rows.join(joined, "row", "left").select("locator", "n_units", *totals)


def salt_skewed_units(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences with a `salt` column, and each possible (`unit`, `salt`) key once.

    A unit is skewed if it has more occurrences than an average shuffle partition holds. It gets one
    salt per partition, assigned by hashing the occurrence's columns. There are always fewer skewed
    units than partitions. All other units get salt 0.
    """
    n_partitions = shuffle_partitions(occurrences.sparkSession)
    unit_hash = F.xxhash64("unit")
    counts = materialize(occurrences.groupBy("unit").count())
    skew_threshold = counts.agg(zero_if_null(F.sum("count"))).first()[0] / n_partitions
    hot_keys = (
        counts.filter(F.col("count") > skew_threshold).select(unit_hash).collect()
    )
    n_salts = F.when(
        unit_hash.isin([row[0] for row in hot_keys]), n_partitions
    ).otherwise(1)
    keys = counts.select(
        "unit", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    )
    return (
        occurrences.withColumn("salt", F.pmod(F.hash(*occurrences.columns), n_salts)),
        keys,
    )


def _get_most_frequent_units(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent short units, using a histogram to avoid a sort."""
    eligible = counts.filter(
        F.octet_length(F.col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    )
    eligible = eligible.withColumn("level", F.floor(4 * F.log2("count")))
    for level, n_units in sorted(
        eligible.groupBy("level").count().collect(), reverse=True
    ):
        limit -= n_units
        if limit < 0:
            return eligible.filter(F.col("level") > level).select("unit")
    return eligible.select("unit")
