"""Projections, filters and previews."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, lit
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import quote_identifiers, named, quote_identifier
from tablewright.functions.formatting import format_cell
from tablewright.functions.numeric import nan_to_null, round_even
from tablewright.functions.text import is_lower
from tablewright.session import run_in_parallel

LEADING_ROWS = 1000
"""Number of leading rows checked for all conditions before falling back to a query per condition."""


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.select(quote_identifiers(columns))


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to "1", "2", etc., for tables whose column names are ambiguous to Spark."""
    return df.toDF(*(str(position) for position in range(1, len(df.columns) + 1)))


def float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Operators expect all missing values in their input to be null."""
    return df.withColumns(
        {name: nan_to_null(named(name)) for name in float_columns(df)}
    )


def round_floats(df: DataFrame, digits: int) -> DataFrame:
    """Round every floating-point column half to even."""
    return df.withColumns(
        {name: round_even(named(name), digits) for name in float_columns(df)}
    )


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    return df.filter(named(column).isNull())


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter(
        reduce(Column.__and__, (named(name).isNotNull() for name in columns))
    )


def filter_lowercase(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_lower(named(column)))


def stack_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot to ``(column_name, value)`` rows so that one aggregation covers all columns."""
    cast_df = df.select([named(name).cast(data_type).alias(name) for name in columns])
    return cast_df.unpivot([], quote_identifiers(columns), "column_name", "value")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def format_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given columns as display strings."""
    return df.withColumns(
        {name: format_cell(named(name), df.schema[name].dataType) for name in columns}
    )


def preview(df: DataFrame, key: str, num_rows: int = 5, digits: int = 3) -> DataFrame:
    """Return the first rows in key order, with floats rounded for display."""
    return round_floats(df.orderBy(quote_identifier(key)).limit(num_rows), digits)


def sample_rows_by_condition(
    df: DataFrame, key: str, conditions: Sequence[Column], per_condition: int = 2
) -> DataFrame:
    """Return the first rows by key for each condition in turn, numbered by ``sample_no``.

    A row selected for several conditions appears once, at its first position, and no extra row is
    sampled to compensate.
    """
    # Collect the keys first so the other columns are read only where the sampled rows are stored.
    flags = {f"_meets_{n}": condition for n, condition in enumerate(conditions)}
    flagged_df = df.withColumns(flags).select(quote_identifier(key), *flags)
    leading_rows = flagged_df.orderBy(quote_identifier(key)).take(LEADING_ROWS)

    def find_matching_rows(flag: str) -> list[Row]:
        rows = [row for row in leading_rows if row[flag]]
        if len(rows) >= per_condition or len(leading_rows) < LEADING_ROWS:
            return rows[:per_condition]
        return (
            flagged_df.filter(flag)
            .select(quote_identifier(key))
            .orderBy(quote_identifier(key))
            .take(per_condition)
        )

    matches = run_in_parallel(
        df.sparkSession, *(partial(find_matching_rows, flag) for flag in flags)
    )
    keys = list(dict.fromkeys(row[key] for rows in matches for row in rows))
    key_array = lit(keys).cast(ArrayType(df.schema[key].dataType))
    sample_no = array_position(key_array, named(key)).cast("int").alias("sample_no")
    return df.filter(named(key).isin(keys)).select(sample_no, "*")
