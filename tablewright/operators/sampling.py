"""Deterministic, exact-size samples and train/test splits.

Each row's key is hashed, and the rows with the smallest hashes are selected. Finding the cutoff
hash reads only the key column; selection is then a comparison, with no sort or shuffle.
The key must be unique.
"""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    desc,
    lit,
    struct,
    when,
)

from tablewright.functions.columns import named
from tablewright.functions.draws import DEFAULT_SEED, ticket
from tablewright.functions.numeric import to_wide_integer
from tablewright.operators.joins import join_small
from tablewright.operators.order_statistics import RankedColumns
from tablewright.operators.ordering import with_rank

DEFAULT_TEST_SHARE = 0.2
MAX_LOW_CARDINALITY_CLASSES = 16

Size = int | float | Fraction
"""A row count if it is an ``int``, otherwise a fraction of the rows, rounded down."""


@dataclass(frozen=True)
class Split:
    """A table split into disjoint training and test sets."""

    table: DataFrame
    in_train: Column
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.table.filter(self.in_train)

    @property
    def test(self) -> DataFrame:
        return self.table.filter(~self.in_train)

    @property
    def part_name(self) -> Column:
        return when(self.in_train, "train").otherwise("test")


@dataclass(frozen=True)
class StratifiedSplit(Split):
    """A split with ``class_quota``, the number of training rows allocated to each row's class."""

    class_quota: Column


def build_sample_conditions(
    df: DataFrame, key: str, sizes: Mapping[str, Size], seed: int = DEFAULT_SEED
) -> dict[str, Column]:
    """Build a filter condition for an independent, exact-size sample per purpose in ``sizes``."""
    return _draw(df, key, sizes, seed)[0]


def sample_exact(
    df: DataFrame, key: str, size: Size, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement."""
    return mark_sample(df, key, size, seed).filter("picked").drop("picked")


def mark_sample(
    df: DataFrame,
    key: str,
    size: Size,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
) -> DataFrame:
    """Add a ``picked`` flag that is true for exactly ``size`` rows."""
    return df.withColumn(
        "picked", build_sample_conditions(df, key, {purpose: size}, seed)[purpose]
    )


def random_split(
    df: DataFrame,
    key: str,
    test_fraction: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out exactly ``ceil(n * test_fraction)`` rows."""
    train_fraction = 1 - Fraction(str(test_fraction))
    conditions, row_count = _draw(df, key, {"split": train_fraction}, seed)
    train_rows = _resolve_sample_size(train_fraction, row_count)
    return Split(df, conditions["split"], train_rows, row_count - train_rows)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> StratifiedSplit:
    """Split like :func:`random_split`, preserving the class proportions of ``label`` in both sets.

    A high-cardinality label requires a sort and adds ``_quota`` and ``_place`` to the table.
    """
    label_col = named(label)
    row_hash = ticket(named(key), "stratified split", seed)
    train_fraction = 1 - Fraction(str(test_fraction))
    class_counts = dict(
        df.groupBy(label_col).count().limit(MAX_LOW_CARDINALITY_CLASSES + 1).collect()
    )
    row_count = (
        sum(class_counts.values())
        if len(class_counts) <= MAX_LOW_CARDINALITY_CLASSES
        else df.count()
    )
    train_rows = _resolve_sample_size(train_fraction, row_count)
    if len(class_counts) <= MAX_LOW_CARDINALITY_CLASSES:
        in_train, quota = _build_quota_filter(
            df, label_col, row_hash, allocate_quotas(train_rows, class_counts)
        )
    else:
        df = _with_rank_and_quota(df, label_col, row_hash, train_rows, row_count)
        in_train = col("_place") <= col("_quota")
        quota = col("_quota")
    return StratifiedSplit(df, in_train, train_rows, row_count - train_rows, quota)


def allocate_quotas(
    sample_size: int, class_counts: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Allocate proportional quotas by the largest remainder method; ties go to the lowest label."""
    total = sum(class_counts.values())
    quotas = {
        label: count * sample_size // total for label, count in class_counts.items()
    }
    remainders = {
        label: count * sample_size % total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts, key=lambda label: (-remainders[label], label is None, label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _build_quota_filter(
    df: DataFrame, label_col: Column, row_hash: Column, quotas: Mapping[Hashable, int]
) -> tuple[Column, Column]:
    """Return a condition selecting rows within their class quota, and a column with that quota."""
    classes = {str(index): label for index, label in enumerate(quotas) if quotas[label]}
    in_quota = lit(False)
    row_quota = lit(0).cast("long")
    if not classes:
        return in_quota, row_quota
    class_filters = {
        name: label_col.eqNullSafe(label) for name, label in classes.items()
    }
    hashes_df = df.select(
        [
            when(in_class, row_hash).alias(name)
            for name, in_class in class_filters.items()
        ]
    )
    cutoff_ranks = {name: [quotas[label] - 1] for name, label in classes.items()}
    cutoffs = RankedColumns(hashes_df, list(classes), "long").values_at(cutoff_ranks)
    for (name, cutoff_rank), cutoff in cutoffs.items():
        in_quota |= class_filters[name] & (row_hash <= cutoff)
        row_quota = when(class_filters[name], cutoff_rank + 1).otherwise(row_quota)
    return in_quota, row_quota


def _with_rank_and_quota(
    df: DataFrame, label_col: Column, row_hash: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Add ``_place``, the rank within each class, and ``_quota``, as in :func:`allocate_quotas`."""
    hashed_df = df.withColumns(
        {"_class": struct(label_col.alias("value")), "_ticket": row_hash}
    )
    numerator = to_wide_integer(col("count")) * sample_size
    base_quotas_df = (
        hashed_df.groupBy("_class")
        .count()
        .withColumns(
            {
                "floor": call_function("div", numerator, lit(row_count)),
                "rest": numerator % row_count,
            }
        )
    )
    by_remainder_df = with_rank(
        base_quotas_df, [desc("rest"), asc_nulls_last("_class.value")], "turn"
    )
    unallocated = sample_size - by_remainder_df.agg(F.sum("floor")).first()[0]
    quota = col("floor") + (col("turn") <= unallocated).cast("long")
    quotas_df = by_remainder_df.select("_class", quota.alias("_quota"))
    ranked_df = with_rank(hashed_df, ["_ticket"], "_place", group="_class")
    return join_small(ranked_df, quotas_df, "_class", spread_by="_ticket").drop(
        "_class", "_ticket"
    )


def _draw(
    df: DataFrame, key: str, sizes: Mapping[str, Size], seed: int
) -> tuple[dict[str, Column], int]:
    """Return the sampling condition for each purpose and the total row count."""
    hashes = {purpose: ticket(named(key), purpose, seed) for purpose in sizes}
    hashes_df = df.select([column.alias(purpose) for purpose, column in hashes.items()])
    ranked = RankedColumns(hashes_df, list(sizes), "long")
    row_count = max(ranked.counts.values(), default=0)
    sample_counts = {
        purpose: _resolve_sample_size(size, row_count)
        for purpose, size in sizes.items()
    }
    cutoffs = ranked.values_at(
        {purpose: [count - 1] for purpose, count in sample_counts.items() if count}
    )
    conditions = {
        purpose: hashes[purpose] <= cutoffs[purpose, count - 1] if count else lit(False)
        for purpose, count in sample_counts.items()
    }
    return conditions, row_count


def _resolve_sample_size(size: Size, row_count: int) -> int:
    # Parse the fraction from its decimal string so that 0.29 of 100 rows is 29 rather than 28.
    count = (
        size if isinstance(size, int) else math.floor(Fraction(str(size)) * row_count)
    )
    if not 0 <= count <= row_count:
        raise ValueError(f"cannot pick {count} of {row_count} rows")
    return count
