"""Value counts and distinct values of categorical columns. Strings sort by code point."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, when

from tablewright.functions.columns import named, quote_identifier
from tablewright.functions.numeric import percentage
from tablewright.functions.text import normalize_text
from tablewright.operators.joins import join_small
from tablewright.operators.ordering import with_rank
from tablewright.operators.rows import drop_missing, stack_columns


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, row_count)`` for each distinct non-null value."""
    unpivoted = drop_missing(stack_columns(df, columns, "string"), "value")
    return unpivoted.groupBy("column_name", col("value").alias("category")).agg(
        count("*").alias("row_count")
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with a per-column ``count_rank``, by descending count and then value."""
    frequency_order = [desc("row_count"), "category"]
    return with_rank(
        value_counts(df, columns), frequency_order, "count_rank", "column_name"
    )


def normalized_value_counts(
    df: DataFrame, columns: Sequence[str], columns_to_normalize: Collection[str]
) -> DataFrame:
    """Return value counts, normalizing text in ``columns_to_normalize`` once per distinct value."""
    counts = value_counts(df, columns)
    category = col("category")
    if not columns_to_normalize:
        return counts
    normalized = when(
        col("column_name").isin(*columns_to_normalize), normalize_text(category)
    )
    grouped = counts.groupBy(
        "column_name", normalized.otherwise(category).alias("category")
    )
    return grouped.agg(F.sum("row_count").alias("row_count"))


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, category, code)`` with 0-based ranks as codes, at any cardinality."""
    return with_codes(value_counts(df, columns).drop("row_count"))


def with_codes(counts: DataFrame) -> DataFrame:
    ranked = with_rank(counts, ["category"], "code", "column_name")
    return ranked.withColumn("code", col("code") - 1)


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's mode (the smallest on ties), or None if it has no values."""
    return commonest(value_counts(df, columns), columns) if columns else {}


def commonest(counts: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    mode = min_by("category", struct(-col("row_count"), "category"))
    mode_by_column = dict(counts.groupBy("column_name").agg(mode).collect())
    return {name: mode_by_column.get(name) for name in columns}


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each ``raw`` spelling with its ``clean`` form, row count and both sort ranks."""
    counts = df.groupBy(named(column).alias("raw")).agg(count("*").alias("row_count"))
    raw_ranks = with_rank(
        counts.withColumn("clean", normalize_text(col("raw"))), ["raw"], "raw_rank"
    )
    clean_ranks = with_rank(
        raw_ranks.select("clean").distinct(), ["clean"], "clean_rank"
    )
    return join_small(raw_ranks, clean_ranks, "clean", spread_by="raw").select(
        "raw", "clean", "row_count", "raw_rank", "clean_rank"
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return ``row_count`` and ``share_pct`` per class, and the majority-class baseline accuracy."""
    class_counts = df.groupBy(quote_identifier(label)).agg(
        count("*").alias("row_count")
    )
    total_count = class_counts.agg(F.sum("row_count")).scalar()
    majority_count = class_counts.agg(F.max("row_count")).scalar()
    return class_counts.withColumns(
        {"total": total_count, "largest": majority_count}
    ).select(
        quote_identifier(label),
        "row_count",
        percentage(col("row_count"), col("total")).alias("share_pct"),
        percentage(col("largest"), col("total")).alias("baseline_accuracy"),
    )
