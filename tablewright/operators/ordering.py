"""Row numbering and order-preserving operations that never move a large table to one partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tablewright.functions.columns import (
    quote_identifiers,
    array_literal,
    named,
    quote_identifier,
)
from tablewright.operators.joins import join_large, join_small
from tablewright.session import run_in_parallel
from tablewright.storage import broadcast_if_small, collect_if_small, materialize

RANGES_PER_PARTITION = 4


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order, using one distributed sort.

    Tied rows go to the same partition, so end ``order_by`` with a tiebreaker to avoid skew.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return with_presorted_row_number(sorted_df, ["_range"], output_col).drop("_range")


def with_presorted_row_number(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers to already sorted rows without shuffling them.

    ``run_cols`` identify and order contiguous runs of rows, such as sorted partitions or file
    splits. Rows are numbered within each run, offset by the row count of all preceding runs.
    """
    # Materialize because generated IDs and sampled range boundaries can change on recomputation.
    materialized = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    run_stats = materialized.groupBy(quote_identifiers(run_cols)).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    # This single-partition window processes only one row per run, not the full table.
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(lit(0)).orderBy(*quote_identifiers(run_cols))
    )
    offset = cumulative_rows - col("_rows") + 1 - col("_first")
    offsets = run_stats.select(*quote_identifiers(run_cols), offset.alias("_shift"))
    return (
        materialized.join(broadcast_if_small(offsets), list(run_cols))
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_serial", "_shift")
    )


def range_bucket_id(df: DataFrame, column: str) -> Column:
    """Return each value's bucket index among ascending ranges with similar row counts.

    Boundaries come from approximate quantiles. They only affect load balancing, not results.
    """
    num_buckets = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = array_literal(
        [i / num_buckets for i in range(1, num_buckets)], "array<double>"
    )
    quantiles = percentile_approx(
        named(column).cast("double"), probabilities, 2 * num_buckets
    )
    edges = sorted(
        {edge for edge in df.agg(quantiles).first()[0] or [] if math.isfinite(edge)}
    )
    edge_array = array_literal(edges, "array<double>")
    step_sizes = array_literal(
        [1 << bit for bit in range(len(edges).bit_length())][::-1], "array<int>"
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        is_above_edge = get(edge_array, index + step - 1) < named(column)
        return when(is_above_edge, index + step).otherwise(index)

    return aggregate(step_sizes, lit(0), binary_search_step)


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, optimized for small DataFrames.

    Small inputs, such as most lists of distinct values, use a plain window function. Larger ones
    fall back to :func:`with_row_number`.
    """
    local_df = collect_if_small(df)
    if local_df is not None:
        window = Window.partitionBy(named(group) if group else lit(0)).orderBy(
            *order_by
        )
        return local_df.coalesce(1).withColumn(
            output_col, row_number().over(window).cast("long")
        )
    if group is None:
        return with_row_number(df, order_by, output_col)
    numbered = with_row_number(df, [named(group), *order_by], output_col)
    # Wrap the group key in a struct to make the join null-safe.
    numbered = numbered.withColumn("_group", struct(named(group)))
    group_offsets = numbered.groupBy("_group").agg(
        (F.min(named(output_col)) - 1).alias("_before")
    )
    return (
        join_small(numbered, group_offsets, "_group", spread_by=output_col)
        .withColumn(output_col, named(output_col) - col("_before"))
        .drop("_group", "_before")
    )


def append_rows(
    df: DataFrame, new_rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Append ``new_rows`` in the given order, with sequential keys after the maximum in ``df``."""
    max_key, numbered = run_in_parallel(
        df.sparkSession,
        lambda: df.agg(F.max(named(key))).first()[0] or 0,
        lambda: with_row_number(new_rows, order_by, key),
    )
    rekeyed = numbered.withColumn(key, named(key) + max_key)
    return df.unionByName(rekeyed.select(quote_identifiers(df.columns)))


def lookup_rows_by_key(
    df: DataFrame, requests: DataFrame, key: str, request_id: str
) -> DataFrame:
    """Return each request with its position ``request_no``, ``is_found`` and the matching row."""
    numbered = with_row_number(requests, [quote_identifier(request_id)], "request_no")
    # If the keys are small enough for Spark to broadcast, only the matching rows are shuffled.
    matched = df.join(
        numbered.select(quote_identifier(key)).distinct(), key, "left_semi"
    )
    joined = join_large(
        numbered, matched.withColumn("is_found", lit(True)), key, request_id
    )
    return joined.withColumn("is_found", col("is_found").isNotNull())
