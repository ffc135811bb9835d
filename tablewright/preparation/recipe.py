"""The preparation pipeline: normalize text, impute, cap, encode and scale, in that order."""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.operators.categories import modes
from tablewright.operators.quantiles import IQR_MULTIPLIER, Summary, summarize_cleaning
from tablewright.preparation.estimators import OneHotEncoder
from tablewright.preparation.steps import (
    IqrCapperModel,
    ImputerModel,
    OneHotEncoderModel,
    LabelEncoderModel,
    MinMaxScalerModel,
    Step,
    TextNormalizer,
    deserialize_state,
    serialize_state,
)
from tablewright.preparation.vocabulary import fit_vocabularies
from tablewright.session import run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.storage import create_local_table


@dataclass(frozen=True)
class Preparation:
    """A fitted :class:`Recipe` that can be applied to other DataFrames.

    Also holds summary statistics of the numeric training columns after imputation and capping.
    """

    text: TextNormalizer
    medians: ImputerModel
    modes: ImputerModel
    fences: IqrCapperModel
    labels: LabelEncoderModel
    indicators: OneHotEncoderModel
    ranges: MinMaxScalerModel
    after_filling: Mapping[str, Summary]
    after_capping: Mapping[str, Summary]

    @property
    def fills(self) -> ImputerModel:
        return ImputerModel(self.medians.learned | self.modes.learned)

    def clean(self, df: DataFrame) -> DataFrame:
        """Normalize text, impute nulls and cap outliers, keeping the values human-readable."""
        return _apply_steps(df, self.text, self.fills, self.fences)

    def transform(self, df: DataFrame) -> DataFrame:
        """Clean, encode and scale."""
        return _apply_steps(self.clean(df), self.labels, self.indicators, self.ranges)

    def for_models(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but emit one index per one-hot column, regardless of cardinality."""
        indexed_df = self.indicators.locate(self.labels.transform(self.clean(df)))
        return self.ranges.transform(indexed_df)

    def without(self, column: str) -> Self:
        """Return a copy for DataFrames that lack ``column``, such as the prediction target."""
        return replace(
            self, **{name: step.without(column) for name, step in self._steps().items()}
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the "preparation" JSON document, plus one table per large vocabulary."""
        document = {
            "steps": serialize_state(
                {k: step.learned for k, step in self._steps().items()}, folder
            ),
            "after_filling": {
                name: asdict(stats) for name, stats in self.after_filling.items()
            },
            "after_capping": {
                name: asdict(stats) for name, stats in self.after_capping.items()
            },
        }
        folder.write_json("preparation", document)

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        document = folder.read_json("preparation")
        field_types = {f.name: f.type for f in fields(cls)}
        states = deserialize_state(document["steps"], folder)
        summaries = {
            stage: {name: Summary(**values) for name, values in document[stage].items()}
            for stage in ("after_filling", "after_capping")
        }
        return cls(
            **{name: field_types[name](states[name]) for name in states}, **summaries
        )

    def state_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per fitted value, for inspecting and comparing fits."""
        state_df = create_local_table(
            spark,
            self._state_rows(),
            "column_name string, statistic string, item_no int,"
            " number_value double, text_value string",
        )
        for name, vocabulary in (
            self.labels.learned | self.indicators.vocabularies
        ).items():
            cols = (
                lit(name),
                lit("category"),
                col("code").cast("int"),
                lit(None),
                "category",
            )
            state_df = state_df.union(vocabulary.table(spark).select(*cols))
        return state_df

    def _state_rows(self) -> Iterator[tuple]:
        for name, median in self.medians.learned.items():
            yield name, "median", 0, median, None
        for name, mode in self.modes.learned.items():
            yield name, "mode", 0, None, mode
        for name, (low, high) in self.fences.learned.items():
            yield name, "lower_bound", 0, low, None
            yield name, "upper_bound", 0, high, None
        for name, (low, high) in self.ranges.learned.items():
            yield name, "min", 0, low, None
            yield name, "max", 0, high, None

    def _steps(self) -> dict[str, Step]:
        return {
            name: step for name, step in vars(self).items() if isinstance(step, Step)
        }


@dataclass(frozen=True)
class Recipe:
    """Specifies the columns each preparation step applies to.

    IQR bounds are fitted after imputation, and scaling ranges after capping.
    """

    normalized: tuple[str, ...] = ()
    median_filled: tuple[str, ...] = ()
    mode_filled: tuple[str, ...] = ()
    capped: tuple[str, ...] = ()
    label_encoded: tuple[str, ...] = ()
    one_hot: Mapping[str, str] = field(default_factory=dict)
    drop_first: bool = False
    scaled: tuple[str, ...] = ()
    iqr_multiplier: float = IQR_MULTIPLIER

    def fit(self, df: DataFrame) -> Preparation:
        """Fit all steps together. ``df`` should be deduplicated and cheap to rescan.

        Fitting sequentially would take at least eight scans. The effect of imputation and capping
        on quartiles and ranges can be derived from ranks alone, so all steps share one summary of
        the numeric columns. Value counts for the string columns are computed in parallel.
        """
        numeric_cols = list(
            dict.fromkeys((*self.median_filled, *self.capped, *self.scaled))
        )
        normalizer = TextNormalizer(self.normalized)
        encoded_cols = [*self.label_encoded, *self.one_hot]
        impute_only_cols = [
            name for name in self.mode_filled if name not in encoded_cols
        ]
        (imputed, capped), (vocabularies, column_modes), impute_only_modes = (
            run_in_parallel(
                df.sparkSession,
                lambda: summarize_cleaning(
                    df,
                    numeric_cols,
                    self.median_filled,
                    self.capped,
                    self.iqr_multiplier,
                ),
                lambda: fit_vocabularies(df, encoded_cols, self.normalized),
                lambda: modes(normalizer.transform(df), impute_only_cols),
            )
        )
        column_modes |= impute_only_modes
        ranges = {
            name: (capped[name].minimum, capped[name].maximum) for name in self.scaled
        }
        return Preparation(
            text=normalizer,
            medians=ImputerModel(
                {name: imputed[name].median for name in self.median_filled}
            ),
            modes=ImputerModel({name: column_modes[name] for name in self.mode_filled}),
            fences=IqrCapperModel(
                {
                    name: imputed[name].fences(self.iqr_multiplier)
                    for name in self.capped
                }
            ),
            labels=LabelEncoderModel(
                {name: vocabularies[name] for name in self.label_encoded}
            ),
            indicators=OneHotEncoder(self.one_hot, self.drop_first).with_vocabularies(
                vocabularies
            ),
            ranges=MinMaxScalerModel(ranges),
            after_filling=imputed,
            after_capping=capped,
        )


def _apply_steps(df: DataFrame, *steps: Step) -> DataFrame:
    return reduce(lambda acc, step: step.transform(acc), steps, df)
