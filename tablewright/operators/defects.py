"""Inject an exact number of known defects into a DataFrame to test downstream cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when

from tablewright.functions.columns import named
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.ordering import append_rows
from tablewright.operators.sampling import Size, mark_sample, build_sample_conditions


def inject_nulls(
    df: DataFrame,
    key: str,
    markers: Mapping[str, str],
    size: Size,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``size`` values to null in each target column, sampled independently per column.

    ``markers`` maps each target column to the name of a new column that flags the sampled rows.
    """
    conditions = build_sample_conditions(
        df, key, {f"blank {column}": size for column in markers}, seed
    )
    is_sampled = dict(zip(markers, conditions.values(), strict=True))
    return df.withColumns(
        {column: when(~is_sampled[column], named(column)) for column in markers}
        | {marker: is_sampled[column] for column, marker in markers.items()}
    )


def inject_lowercase(
    df: DataFrame, key: str, column: str, size: Size, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Lowercase ``size`` values of a column and flag their rows as ``picked``."""
    flagged = mark_sample(df, key, size, seed, purpose=f"lowercase {column}")
    text = named(column)
    return flagged.withColumn(column, when(col("picked"), lower(text)).otherwise(text))


def inject_outliers(
    df: DataFrame,
    key: str,
    column: str,
    size: Size,
    factor: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply ``size`` values of a column by ``factor`` and flag their rows as ``picked``."""
    flagged = mark_sample(df, key, size, seed, purpose=f"inflate {column}")
    value = named(column)
    return flagged.withColumn(
        column, when(col("picked"), value * factor).otherwise(value)
    )


def inject_duplicates(
    df: DataFrame, key: str, size: Size, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement and append a duplicate of each with a new key.

    Adds ``is_copy`` and ``source_<key>``, the key of the original row (its own key if not a copy).
    """
    source_key = f"source_{key}"
    originals = df.withColumns({"is_copy": lit(False), source_key: named(key)})
    is_sampled = build_sample_conditions(df, key, {"copy": size}, seed)["copy"]
    duplicates = originals.filter(is_sampled).withColumn("is_copy", lit(True))
    return append_rows(originals, duplicates, key, order_by=[named(source_key)])
