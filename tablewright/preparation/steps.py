"""Fitted preparation steps, as ``pyspark.ml`` models for batch and streaming DataFrames.

Fitted values are inlined in the query plan as literals, so any number of steps runs as a single
projection with no shuffle. Only large vocabularies require a join.
"""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, concat, lit

from tablewright.functions.columns import quote_identifiers, named, quote_identifier
from tablewright.functions.numeric import clip, double, fail_on_unknown_key
from tablewright.functions.text import normalize_text
from tablewright.operators.rows import union_all
from tablewright.preparation.vocabulary import Vocabulary, load_vocabulary
from tablewright.sources.outputs import OutputFolder


class Step(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that hold fitted state keyed by column name."""

    state = Param(Params._dummy(), "state", "the learned values, by column name")

    def __init__(self, state: Mapping[str, Any] | None = None):
        super().__init__()
        self._set(state=dict(state or {}))

    @property
    def learned(self) -> dict[str, Any]:
        return self.getOrDefault(self.state)

    def without(self, column: str) -> Self:
        return type(self)(
            {name: state for name, state in self.learned.items() if name != column}
        )

    def write(self) -> DefaultParamsWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StepReader(cls)


def serialize_state(state: Mapping[str, Any], folder: OutputFolder) -> dict[str, Any]:
    """Convert fitted state to JSON data, writing large vocabularies as tables in ``folder``."""
    vocabulary_ids = count(1)

    def serialize(value: Any) -> Any:
        if isinstance(value, Vocabulary):
            return {
                "$vocabulary": value.save(folder, f"vocabulary_{next(vocabulary_ids)}")
            }
        return (
            {key: serialize(value[key]) for key in value}
            if isinstance(value, Mapping)
            else value
        )

    return serialize(state)


def deserialize_state(serialized: Any, folder: OutputFolder) -> Any:
    if not isinstance(serialized, Mapping):
        return serialized
    if "$vocabulary" in serialized:
        return load_vocabulary(serialized["$vocabulary"], folder)
    return {key: deserialize_state(value, folder) for key, value in serialized.items()}


class _StepWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        state = serialize_state(
            self.instance.learned, OutputFolder(self.sparkSession, path)
        )
        self.saveMetadata(
            self.instance, path, self.sparkSession, paramMap={"state": state}
        )


class _StepReader(DefaultParamsReader):
    def load(self, path: str) -> Step:
        step = super().load(path)
        step.set(
            step.state,
            deserialize_state(step.learned, OutputFolder(self.sparkSession, path)),
        )
        return step


class ColumnStep(Step):
    """Replaces each column with an expression built from its fitted state."""

    def expression(self, col: Column, state: Any) -> Column:
        raise NotImplementedError

    def expressions(self) -> dict[str, Column]:
        return {
            name: self.expression(named(name), state)
            for name, state in self.learned.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.expressions()) if self.learned else dataset


class TextNormalizer(ColumnStep):
    """Trims and title-cases string columns. Requires no fitting."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__(dict.fromkeys(columns))

    def expression(self, col: Column, state: None) -> Column:
        return normalize_text(col)


class ImputerModel(ColumnStep):
    """Replaces nulls with a per-column fill value."""

    def expression(self, col: Column, state: float | str | None) -> Column:
        return coalesce(col, lit(state))


class IqrCapperModel(ColumnStep):
    """Clips each column to its fitted ``(low, high)`` IQR bounds."""

    def expression(self, col: Column, state: Sequence[float | None]) -> Column:
        return clip(col, *state)


class MinMaxScalerModel(ColumnStep):
    """Scales each column's fitted ``(minimum, maximum)`` to [0, 1]; new values may fall outside.

    A column that was constant during fitting is only shifted, so that the constant maps to 0.
    """

    def expression(self, col: Column, state: Sequence[float | None]) -> Column:
        low, high = state
        return double(None) if low is None else (col - low) / (high - low or 1.0)


class LabelEncoderModel(Step):
    """Replaces each string with its code in the column's vocabulary.

    An unseen value fails the job; use :meth:`split_off_unknown` to quarantine such rows first.
    """

    def split_off_unknown(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with only known or null categories, and rows with unseen ones."""
        flagged_df = df.withColumn("_known", lit(True))
        for name, vocab in self.learned.items():
            is_known = F.col("_known") & (
                F.col("_code").isNotNull() | named(name).isNull()
            )
            flagged_df = vocab.encode(flagged_df, named(name), "_code").withColumn(
                "_known", is_known
            )
        known_df = flagged_df.filter("_known")
        unknown_df = flagged_df.filter("NOT _known")
        return known_df.drop("_known", "_code"), unknown_df.drop("_known", "_code")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, vocab in self.learned.items():
            encoded_df = vocab.encode(dataset, named(name), "_code")
            dataset = encoded_df.withColumn(
                name, fail_on_unknown_key(F.col("_code"), named(name))
            )
        return dataset.drop("_code")


class OneHotEncoderModel(Step):
    """Replaces string columns with 0/1 indicators appended after the other columns.

    Each column's state holds a ``prefix``, a ``vocabulary`` and a ``drop_first`` flag. Null, unseen
    and dropped values encode as all zeros. A column's indicators are packed in one array,
    ``<prefix>_flags``, so that the schema does not depend on the data; :meth:`spread` unpacks them.
    """

    @property
    def vocabularies(self) -> dict[str, Vocabulary]:
        return {name: state["vocabulary"] for name, state in self.learned.items()}

    @property
    def widths(self) -> dict[str, int]:
        """The length of each indicator array, keyed by output column name."""
        return {
            f"{state['prefix'].lower()}_flags": max(
                state["vocabulary"].size - state["drop_first"], 0
            )
            for state in self.learned.values()
        }

    @property
    def names(self) -> list[str]:
        """The ``<prefix>_<value>`` name of each indicator, in order."""
        return [
            name
            for state in self.learned.values()
            for name in state["vocabulary"].column_names(state["prefix"])[
                state["drop_first"] :
            ]
        ]

    def name_table(self, spark: SparkSession, first_place: int) -> DataFrame:
        """Return indicator names as ``(place, name)`` rows, for when they are too many to collect."""
        name_dfs = []
        for state, width in zip(self.learned.values(), self.widths.values()):
            index = F.col("code") - int(state["drop_first"])
            name = concat(lit(f"{state['prefix']}_"), "category").alias("name")
            categories_df = state["vocabulary"].table(spark).filter(index >= 0)
            name_dfs.append(
                categories_df.select((first_place + index).alias("place"), name)
            )
            first_place += width
        return union_all(name_dfs)

    def locate(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but emit only each array's active index, or -1 if it is all zeros."""
        for (name, state), output_col in zip(self.learned.items(), self.widths):
            index = coalesce(
                named(output_col) - int(state["drop_first"]), lit(-1)
            ).cast("int")
            df = (
                state["vocabulary"]
                .encode(df, named(name), output_col)
                .withColumn(output_col, index)
            )
        return df.drop(*self.learned)

    def spread(self, encoded_df: DataFrame) -> DataFrame:
        """Expand the indicator arrays into one column per indicator."""
        other_cols = encoded_df.drop(*self.widths).columns
        exprs = (
            f"{quote_identifier(name)}[{i}]"
            for name, size in self.widths.items()
            for i in range(size)
        )
        return encoded_df.selectExpr(*quote_identifiers(other_cols), *exprs).toDF(
            *other_cols, *self.names
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays = {
            name: _flags(named(name), width) for name, width in self.widths.items()
        }
        return self.locate(dataset).withColumns(arrays)


class WideOneHotEncoderModel(OneHotEncoderModel):
    """One-hot encodes string columns into one named column per indicator."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.spread(super()._transform(dataset))


def _flags(index: Column, width: int) -> Column:
    return concat(
        array_repeat(lit(0), index),
        array_repeat(lit(1), (index >= 0).cast("int")),
        array_repeat(lit(0), width - index - 1),
    )
