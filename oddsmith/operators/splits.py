"""Reproducible random splits with exact sizes.

Splits are consecutive ranges of a seeded digest of the row key. Digests are uniformly distributed,
so each boundary is found in a few passes that count rows by increasingly long digest prefixes.
Rows are then assigned by comparing their digest with the boundaries, avoiding a sort or shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_digest
from oddsmith.functions.values import known
from oddsmith.operators.distributions import group_stats
from oddsmith.operators.ordering import global_window
from oddsmith.operators.reshaping import stack

SPLIT = "split"
SPLITS = ("train", "val", "test")
MAX_CLASSES = 1_000

SplitSizes = dict[str, int]
SplitSizer = Callable[[int], SplitSizes]

_DIGEST_DIGITS = 32
_FIRST_PASS_DIGITS = 2
_LATER_PASS_DIGITS = 3


def _ceil_div(n: int, divisor: int) -> int:
    return -(-n // divisor)


def ceil_sizes(n: int) -> SplitSizes:
    """Allocate 20% of rows to test and 25% of the remainder to validation, both rounded up."""
    test = _ceil_div(n, 5)
    val = _ceil_div(n - test, 4)
    return {"train": n - val - test, "val": val, "test": test}


def floor_sizes(n: int) -> SplitSizes:
    """Allocate 20% of rows each to validation and test, rounded down."""
    return {"train": n - 2 * (n // 5), "val": n // 5, "test": n // 5}


def holdout_sizes(n: int) -> SplitSizes:
    """Allocate 20% of rows to validation, rounded up, with no test set."""
    return {"train": n - _ceil_div(n, 5), "val": _ceil_div(n, 5)}


def fold_names(k: int) -> tuple[str, ...]:
    """Return the split names for `k` folds."""
    return tuple(f"fold{index}" for index in range(k))


def fold_sizes(n: int, k: int, hold_out_test: bool) -> SplitSizes:
    """Return fold sizes within one row of each other, largest first, and an optional 20% test set."""
    test = _ceil_div(n, 5) if hold_out_test else 0
    size, remainder = divmod(n - test, k)
    return {name: size + (i < remainder) for i, name in enumerate(fold_names(k))} | {
        "test": test
    }


def stratified_sizes(
    class_counts: Mapping[str, int], sizer: SplitSizer
) -> dict[str, SplitSizes]:
    """Allocate each split proportionally across classes using the largest remainder method."""
    remaining = dict(sorted(class_counts.items()))
    sizes = {name: {} for name in remaining}
    for split, split_size in sizer(sum(remaining.values())).items():
        total = max(sum(remaining.values()), 1)
        quotas = {
            name: divmod(split_size * count, total) for name, count in remaining.items()
        }
        unallocated = split_size - sum(quotient for quotient, _ in quotas.values())
        for rank, name in enumerate(sorted(quotas, key=lambda name: -quotas[name][1])):
            sizes[name][split] = quotas[name][0] + (rank < unallocated)
            remaining[name] -= sizes[name][split]
    return sizes


def random_split(
    df: DataFrame, key: str, seed: int, sizer: SplitSizer = ceil_sizes
) -> DataFrame:
    """Add a `split` column, independent of row order and partitioning. The key must be unique."""
    return random_splits(df, key, {SPLIT: seed}, sizer)


def random_splits(
    df: DataFrame, key: str, seeds: Mapping[str, int], sizer: SplitSizer
) -> DataFrame:
    """Add one split column per named seed. All of them share the same passes over the data."""
    digests = {name: seeded_digest(seed, key) for name, seed in seeds.items()}
    boundaries = _find_split_boundaries(
        stack(df, digests, "string", names=("ordering", "digest")),
        lambda totals: {name: sizer(count) for name, count in totals.items()},
    )
    splits = {name: _assign_split(F.col(name), boundaries[name]) for name in seeds}
    return df.withColumns(digests).withColumns(splits)


def kfold_assign(
    df: DataFrame, key: str, k: int, seed: int, hold_out_test: bool = False
) -> DataFrame:
    """Add a `split` column with `k` cross-validation folds and an optional test set."""
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return random_split(df, key, seed, lambda n: fold_sizes(n, k, hold_out_test))


def stratified_split(
    df: DataFrame, key: str, target: str, seed: int, sizer: SplitSizer = ceil_sizes
) -> DataFrame:
    """Add a `split` column stratified by `target`, with the same split sizes as `random_split`."""
    stratum = F.to_json(F.array(target))
    digest = seeded_digest(seed, key)
    boundaries = _find_split_boundaries(
        df.select(stratum.alias("ordering"), digest.alias("digest")),
        lambda totals: stratified_sizes(totals, sizer),
    )
    splits = (
        F.when(stratum == name, _assign_split(F.col(SPLIT), boundaries[name]))
        for name in boundaries
    )
    split = F.coalesce(*splits, F.lit(None).cast("string"))
    return df.withColumn(SPLIT, digest).withColumn(SPLIT, split)


def _assign_split(digest: Column, boundaries: Mapping[str, str]) -> Column:
    names = list(boundaries)
    upper_bounds = list(boundaries.values())[1:]
    split = F.lit(names[-1] if names else None).cast("string")
    for name, upper_bound in reversed(list(zip(names, upper_bounds))):
        split = F.when(digest < upper_bound, name).otherwise(split)
    return split


@dataclass
class _SplitBoundary:
    """The start of a split, at offset `skip` among the `rows` rows with digest prefix `prefix`."""

    ordering: str
    split: str
    skip: int
    prefix: str = ""
    rows: int = 0

    @property
    def is_open(self) -> bool:
        return self.skip > 0 and len(self.prefix) < _DIGEST_DIGITS

    def narrow(self, buckets: Sequence[tuple[str, int]]) -> None:
        for prefix, count in (
            bucket for bucket in buckets if bucket[0].startswith(self.prefix)
        ):
            if self.skip < count:
                self.prefix, self.rows = prefix, count
                return
            self.skip -= count


def _find_split_boundaries(
    digests_df: DataFrame,
    compute_sizes: Callable[[dict[str, int]], dict[str, SplitSizes]],
) -> dict[str, dict[str, str]]:
    """Return the starting digest prefix of each non-empty split, grouped by ordering."""
    digits = _FIRST_PASS_DIGITS
    buckets = _count_prefixes(digests_df, digits, limit=MAX_CLASSES * 16**digits)
    totals = {
        name: sum(count for _, count in counts) for name, counts in buckets.items()
    }
    boundaries = [
        _SplitBoundary(ordering, split, offset)
        for ordering, sizes in compute_sizes(totals).items()
        for (split, size), offset in zip(
            sizes.items(), accumulate(sizes.values(), initial=0)
        )
        if size
    ]
    pending = [boundary for boundary in boundaries if boundary.is_open]
    while True:
        for boundary in pending:
            boundary.narrow(buckets[boundary.ordering])
        if not (pending := [boundary for boundary in pending if boundary.is_open]):
            break
        bucket_key = F.concat("ordering", F.substring("digest", 1, digits))
        candidates_df = digests_df.filter(
            bucket_key.isin([b.ordering + b.prefix for b in pending])
        )
        use_full_digest = all(
            boundary.rows <= 16**_LATER_PASS_DIGITS for boundary in pending
        )
        digits = _DIGEST_DIGITS if use_full_digest else digits + _LATER_PASS_DIGITS
        buckets = _count_prefixes(
            candidates_df, digits, limit=len(pending) * 16**_LATER_PASS_DIGITS
        )

    start_prefixes = defaultdict(dict)
    for boundary in boundaries:
        start_prefixes[boundary.ordering][boundary.split] = boundary.prefix
    return start_prefixes


def _count_prefixes(digests_df: DataFrame, digits: int, limit: int) -> dict[str, list]:
    prefix_col = F.substring("digest", 1, digits).alias("prefix")
    counts = (
        digests_df.groupBy("ordering", prefix_col).count().limit(limit + 1).collect()
    )
    if len(counts) > limit:
        raise ValueError(f"A split can be stratified by up to {MAX_CLASSES} classes")
    buckets = defaultdict(list)
    for ordering, prefix, count in sorted(counts):
        buckets[ordering].append((prefix, count))
    return buckets


def union_splits(df: DataFrame, splits: Sequence[str], name: str) -> DataFrame:
    """Merge several splits into one called `name`, such as train and val before a final fit."""
    return df.withColumn(
        SPLIT, F.when(F.col(SPLIT).isin(*splits), name).otherwise(F.col(SPLIT))
    )


def split_summary(
    df: DataFrame,
    target: str,
    timestamp_col: str | None = None,
    include_median: bool = False,
) -> DataFrame:
    """Return each split's row count, row share, target mean and, given `timestamp_col`, date range.

    Set `include_median` to add the target's exact median. Mean and median ignore missing values.
    """
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.avg(known(df, target)).alias("target_mean"),
    ]
    if timestamp_col:
        date = F.to_date(timestamp_col)
        agg_exprs += [F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    total = F.sum("n_rows").over(global_window())
    summary_df = (
        df.groupBy(SPLIT).agg(*agg_exprs).withColumn("share", F.col("n_rows") / total)
    )
    if not include_median:
        return summary_df
    medians_df = group_stats(df, [SPLIT], target).selectExpr(
        SPLIT, "median as target_median"
    )
    return summary_df.join(medians_df, SPLIT, "left")


def check_splits(df: DataFrame, key: str, sizer: SplitSizer = ceil_sizes) -> None:
    """Raise `ValueError` unless each key is in exactly one split and split sizes match `sizer`."""
    keys_df = df.groupBy(key).agg(F.count("*").alias("rows"), F.min(SPLIT).alias(SPLIT))
    counts = keys_df.groupBy(SPLIT).agg(F.count("*"), F.sum("rows")).collect()
    actual = {split: n_keys for split, n_keys, _ in counts}
    expected = {
        name: n for name, n in sizer(sum(n_rows for *_, n_rows in counts)).items() if n
    }
    if actual != expected:
        raise ValueError(
            f"The splits hold {actual} different keys instead of {expected}"
        )
