"""Duplicate detection and deduplication.

Rows are duplicates if they match on every column except the row key; nulls compare equal. Each
task partially aggregates its duplicates before the shuffle, so even a record with billions of
duplicates causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.functions.columns import quote_identifiers, named


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate records, keeping the row with the smallest key."""
    return (
        _group_by_record(df, key)
        .agg(F.min(named(key)).alias(key))
        .select(quote_identifiers(df.columns))
    )


def find_duplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Return the first row of each duplicated record, with its number of ``surplus_copies``."""
    records = _group_by_record(df, key).agg(
        F.min(named(key)).alias(key), (count("*") - 1).alias("surplus_copies")
    )
    return records.filter(col("surplus_copies") > 0)


def duplicate_count(df: DataFrame, key: str) -> int:
    """Count the rows that :func:`drop_duplicates` would remove."""
    return find_duplicate_records(df, key).agg(F.sum("surplus_copies")).first()[0] or 0


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark limits each task to one row per key before shuffling."""
    row_number = F.row_number().over(
        Window.partitionBy(quote_identifiers(keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _group_by_record(df: DataFrame, key: str) -> GroupedData:
    return df.groupBy(quote_identifiers(name for name in df.columns if name != key))
