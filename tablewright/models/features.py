"""Assemble training examples from a prepared DataFrame.

``features`` is either a dense numeric array or a sparse vector: a struct of its ``size`` and the
``indices`` and ``values`` of potentially nonzero entries. Every model accepts both formats.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import wraps
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import named
from tablewright.preparation.steps import OneHotEncoderModel
from tablewright.storage import create_local_table


class NoExamplesError(ValueError):
    def __init__(self) -> None:
        super().__init__("there are no examples to learn from")


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns (``numbers``), then one-hot groups (``indicators``)."""

    numbers: tuple[str, ...]
    indicators: OneHotEncoderModel

    @classmethod
    def of(
        cls,
        prepared: DataFrame,
        indicators: OneHotEncoderModel,
        exclude: Collection[str],
    ) -> Self:
        """Build a layout in schema order, omitting ``exclude`` (the key and target columns)."""
        skipped_columns = {*indicators.widths, *exclude}
        return cls(
            tuple(name for name in prepared.columns if name not in skipped_columns),
            indicators,
        )

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *self.indicators.names]

    def vector(self) -> Column:
        """Concatenate all features into one array. Requires indicators packed into arrays."""
        numeric_features = F.array([named(name) for name in self.numbers])
        arrays = [numeric_features, *map(named, self.indicators.widths)]
        return concat(*(array.cast("array<double>") for array in arrays))

    def examples(
        self, prepared: DataFrame, key: str, label: Column | None = None
    ) -> DataFrame:
        """Return ``(id, features)``, plus ``label`` if given, with one entry per one-hot group.

        After imputation, only columns that were entirely null can still contain nulls. They carry
        no information and are treated as 0.
        """
        indices = [lit(index) for index in range(len(self.numbers))]
        values = [
            coalesce(named(name).cast("double"), lit(0.0)) for name in self.numbers
        ]
        size = len(self.numbers)
        for group, width in self.indicators.widths.items():
            if width:
                active_index = _one_hot_index(prepared, group)
                indices.append(size + greatest(active_index, lit(0)))
                values.append((active_index >= 0).cast("double"))
                size += width
        features = _sparse_vector(lit(size), F.array(indices), F.array(values))
        label_cols = [] if label is None else [label.cast("double").alias("label")]
        return prepared.select(
            named(key).alias("id"), features.alias("features"), *label_cols
        )


def sparse_features(examples: DataFrame) -> Column:
    features = col("features")
    if not _is_array(examples, "features"):
        return features
    return _sparse_vector(
        F.size(features), sequence(lit(0), F.size(features) - 1), features
    )


def dense_features(examples: DataFrame) -> Column:
    features = col("features")
    if _is_array(examples, "features"):
        return features

    def value_at(default: Column, index: Column) -> Column:
        position = array_position(features["indices"], index).cast("int") - 1
        return coalesce(get(features["values"], position), default)

    return transform(array_repeat(lit(0.0), features["size"]), value_at)


def feature_count(examples: DataFrame) -> int:
    return examples.select(sparse_features(examples)["size"]).first()[0]


def count_examples(examples: DataFrame) -> int:
    """Count the labelled examples, raising ``NoExamplesError`` if there are none."""
    if not (count := examples.agg(F.count("label")).first()[0]):
        raise NoExamplesError
    return count


def empty_without_examples[Job: Callable[..., DataFrame]](
    schema: str,
) -> Callable[[Job], Job]:
    """Make a job return an empty DataFrame with ``schema`` if it raises ``NoExamplesError``."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NoExamplesError:
                return create_local_table(spark, [], schema)

        return wrapper

    return decorator


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    vector = struct(size, indices, values)
    return vector.cast("struct<size: int, indices: array<int>, values: array<double>>")


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _one_hot_index(prepared: DataFrame, group: str) -> Column:
    if _is_array(prepared, group):
        return array_position(named(group), 1).cast("int") - 1
    return named(group)
