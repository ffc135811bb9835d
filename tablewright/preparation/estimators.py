"""One estimator per preparation step, for use standalone or in a ``pyspark.ml`` pipeline.

Unlike their MLlib counterparts, they compute exact medians, scale constant columns to 0, assign
codes in sorted order, and drop the first category rather than the last in one-hot encoding.
To fit multiple steps in fewer passes, use :class:`tablewright.preparation.recipe.Recipe`.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tablewright.functions.columns import named
from tablewright.operators.categories import modes
from tablewright.operators.quantiles import IQR_MULTIPLIER, quantiles, summarize
from tablewright.preparation.steps import (
    IqrCapperModel,
    ImputerModel,
    OneHotEncoderModel,
    LabelEncoderModel,
    WideOneHotEncoderModel,
    MinMaxScalerModel,
)
from tablewright.preparation.vocabulary import Vocabulary, fit_vocabularies


class ColumnEstimator(Estimator):
    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)


class MedianImputer(ColumnEstimator):
    """Computes the exact median of each numeric column for imputing nulls."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        medians = quantiles(dataset, self.columns, [0.5])
        return ImputerModel({name: median for name, (median,) in medians.items()})


class ModeImputer(ColumnEstimator):
    """Computes the mode of each string column for imputing nulls; ties use the smallest value."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        return ImputerModel(modes(dataset, self.columns))


class IqrCapper(ColumnEstimator):
    """Computes outlier bounds ``multiplier`` interquartile ranges below Q1 and above Q3."""

    def __init__(self, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER):
        super().__init__(columns)
        self.multiplier = multiplier

    def _fit(self, dataset: DataFrame) -> IqrCapperModel:
        summaries = summarize(dataset, self.columns)
        return IqrCapperModel(
            {
                name: summary.fences(self.multiplier)
                for name, summary in summaries.items()
            }
        )


class LabelEncoder(ColumnEstimator):
    """Fits a sorted vocabulary for each string column."""

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        return LabelEncoderModel(fit_vocabularies(dataset, self.columns)[0])


class OneHotEncoder(ColumnEstimator):
    """Fits a one-hot encoding of string columns. ``prefixes`` maps each to its output prefix.

    With ``spread``, each indicator is a ``<prefix>_<value>`` column; otherwise each input column
    becomes one array.
    """

    def __init__(
        self,
        prefixes: Mapping[str, str],
        drop_first: bool = False,
        spread: bool = False,
    ):
        super().__init__(list(prefixes))
        self.prefixes = dict(prefixes)
        self.drop_first = drop_first
        self.spread = spread

    def with_vocabularies(
        self, vocabularies: Mapping[str, Vocabulary]
    ) -> OneHotEncoderModel:
        """Build the fitted model from precomputed vocabularies."""
        state = {
            name: dict(
                prefix=prefix, vocabulary=vocabularies[name], drop_first=self.drop_first
            )
            for name, prefix in self.prefixes.items()
        }
        return (
            WideOneHotEncoderModel(state) if self.spread else OneHotEncoderModel(state)
        )

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        return self.with_vocabularies(fit_vocabularies(dataset, self.columns)[0])


class MinMaxScaler(ColumnEstimator):
    """Computes the minimum and maximum of each numeric column for scaling."""

    def _fit(self, dataset: DataFrame) -> MinMaxScalerModel:
        double_cols = [named(name).cast("double") for name in self.columns]
        ranges = dataset.agg(
            *(array(F.min(col), F.max(col)) for col in double_cols)
        ).first()
        return MinMaxScalerModel(dict(zip(self.columns, ranges, strict=True)))
