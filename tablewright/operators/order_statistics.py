"""Exact order statistics (k-th smallest values) without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task. Instead, this module builds
a coarse histogram in one pass to locate the bucket containing each requested rank. Each further
pass splits only those buckets into thousands of sub-buckets, until the rank resolves to a bucket's
minimum or maximum. Only bucket statistics are shuffled, so heavily repeated values cause no skew.
Small integers resolve in the first pass and monetary amounts in the second, regardless of the
row count.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.functions.columns import named
from tablewright.operators.rows import nans_to_nulls

BUCKETS_PER_DOUBLING = 256
BUCKETS_PER_SPLIT = 32_768
SPLITS_PER_PASS = 32

Number = int | float


class _Bucket(NamedTuple):
    """A bucket of values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    first_rank: int
    size: int
    low: Number
    high: Number

    def value_at(self, rank: int) -> Number | None:
        """Return the value at ``rank``, or None if the bucket must be split to resolve it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None

    def holds(self, value: str) -> str:
        """Return a SQL predicate that tests whether a value falls in this bucket."""
        return f"{value} BETWEEN {_sql_literal(self.low)} AND {_sql_literal(self.high)}"

    def part_of(self, value: str) -> str:
        """Return SQL for a value's sub-bucket index. ``low`` and ``high`` never share an index."""
        span = self.high - self.low
        offset = f"({value} - {_sql_literal(self.low)})"
        return f"floor({offset} / {_sql_literal(span)} * {self._parts})"

    @property
    def _parts(self) -> int:
        """Sub-bucket count. Rows bound the non-empty ones, so small buckets can split very finely."""
        return BUCKETS_PER_SPLIT if self.size > BUCKETS_PER_SPLIT else 2**52


class _Histogram(NamedTuple):
    """Consecutive buckets in ascending order."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def bucket_of(self, rank: int, first_rank: int = 0) -> _Bucket:
        end_ranks = first_rank + self.sizes.cumsum()
        if not first_rank <= rank < end_ranks[-1]:
            raise IndexError(f"there is no value of rank {rank}")
        index = end_ranks.searchsorted(rank, side="right")
        size, low, high = (column[index].item() for column in self)
        return _Bucket(end_ranks[index].item() - size, size, low, high)


class RankedColumns:
    """Rank lookups on numeric columns, using histograms built once and refined in shared passes.

    Columns are cast to ``data_type``, "double" or "long". ``counts`` and ``missing`` hold the
    non-null and null counts of each column.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], data_type: str = "double"
    ):
        self._places = {name: index for index, name in enumerate(columns)}
        values = [
            named(name).cast(data_type).alias(f"c{index}")
            for name, index in self._places.items()
        ]
        self._table = nans_to_nulls(df.select(values))
        # Log-scale buckets avoid an extra pass to find the range of the values.
        magnitude = (
            f"floor(ln(abs(double(value))) * {BUCKETS_PER_DOUBLING / math.log(2)}D)"
        )
        unpivoted = _unpivot_columns(self._table, self._places.values())
        bucket_stats = _collect_bucket_stats(
            unpivoted, owner="place", bucket=f"2 * {magnitude} + int(value < 0)"
        )
        self._histograms = _histograms(bucket_stats)
        self.counts = dict.fromkeys(columns, 0)
        self.missing = dict.fromkeys(columns, 0)
        totals = bucket_stats.group_by("owner").aggregate(
            [("rows", "sum"), ("size", "sum")]
        )
        for total in totals.to_pylist():
            self.counts[columns[total["owner"]]] = total["size_sum"]
            self.missing[columns[total["owner"]]] = (
                total["rows_sum"] - total["size_sum"]
            )

    def values_at(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[tuple[str, int], Number]:
        """Return the value at each requested 0-based rank, keyed by ``(column, rank)``."""
        buckets_by_rank = {
            (name, rank): self._histograms[self._places[name]].bucket_of(rank)
            for name, column_ranks in ranks.items()
            for rank in column_ranks
        }
        while unresolved := {
            (name, bucket)
            for (name, rank), bucket in buckets_by_rank.items()
            if bucket.value_at(rank) is None
        }:
            sub_histograms = self._split(sorted(unresolved)[:SPLITS_PER_PASS])
            for (name, rank), bucket in buckets_by_rank.items():
                if (name, bucket) in sub_histograms:
                    buckets_by_rank[name, rank] = sub_histograms[
                        name, bucket
                    ].bucket_of(rank, bucket.first_rank)
        return {
            (name, rank): bucket.value_at(rank)
            for (name, rank), bucket in buckets_by_rank.items()
        }

    def _split(
        self, parents: list[tuple[str, _Bucket]]
    ) -> dict[tuple[str, _Bucket], _Histogram]:
        """Split buckets into sub-buckets in a single pass that reads only their columns."""
        predicates = []
        parent_cases = []
        sub_bucket_cases = []
        for parent_index, (name, bucket) in enumerate(parents):
            column_index = self._places[name]
            predicates.append(bucket.holds(f"c{column_index}"))
            parent_cases.append(
                f"WHEN place = {column_index} AND {bucket.holds('value')} THEN {parent_index}"
            )
            sub_bucket_cases.append(
                f"WHEN {parent_index} THEN {bucket.part_of('value')}"
            )
        column_indices = sorted({self._places[name] for name, _ in parents})
        unpivoted = (
            _unpivot_columns(self._table.where(" OR ".join(predicates)), column_indices)
            .withColumn("parent", expr(f"CASE {' '.join(parent_cases)} END"))
            .where("parent IS NOT NULL")
        )
        bucket_stats = _collect_bucket_stats(
            unpivoted,
            owner="parent",
            bucket=f"CASE parent {' '.join(sub_bucket_cases)} END",
        )
        if bucket_stats["size"].to_numpy().sum() != sum(
            bucket.size for _, bucket in parents
        ):
            raise RuntimeError("the table changed between passes; materialize it first")
        return {
            parents[parent_index]: histogram
            for parent_index, histogram in _histograms(bucket_stats).items()
        }


def _unpivot_columns(table: DataFrame, column_indices: Iterable[int]) -> DataFrame:
    """Unpivot to ``(place, value)``. Grouping by column index is several times faster than by name."""
    stack_args = [f"{index}, c{index}" for index in column_indices]
    return table.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
    )


def _collect_bucket_stats(unpivoted: DataFrame, owner: str, bucket: str) -> pa.Table:
    """Collect each bucket's ``owner``, ``rows``, non-null ``size``, ``least`` and ``most``."""
    bucket_stats = unpivoted.groupBy(
        col(owner).alias("owner"), expr(bucket).alias("bucket")
    ).agg(
        count("*").alias("rows"),
        count("value").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    return bucket_stats.drop("bucket").toArrow()


def _histograms(tallies: pa.Table) -> dict[int, _Histogram]:
    sorted_stats = tallies.drop_null().sort_by("least").to_pandas()
    return {
        owner: _Histogram(
            *(buckets[field].to_numpy() for field in ("size", "least", "most"))
        )
        for owner, buckets in sorted_stats.groupby("owner")
    }


def _sql_literal(number: Number) -> str:
    return f"{number}D" if isinstance(number, float) else f"{number}L"
