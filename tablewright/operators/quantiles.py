"""Exact and approximate quantiles and five-number summaries."""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tablewright.functions.columns import named
from tablewright.functions.numeric import double
from tablewright.operators.order_statistics import RankedColumns

IQR_MULTIPLIER = 1.5
DEFAULT_RANK_ERROR = 0.0005

WeightedValues = Sequence[tuple[float, Fraction]]
"""The ``(value, weight)`` pairs from which a quantile is interpolated."""


@dataclass(frozen=True)
class Summary:
    """The five-number summary of a column. The statistics are None if it has no non-null values.

    ``present`` and ``missing`` are always the non-null and null counts before imputation.
    """

    present: int
    missing: int
    minimum: float | None
    q1: float | None
    median: float | None
    q3: float | None
    maximum: float | None

    @property
    def rows(self) -> int:
        return self.present + self.missing

    @property
    def quartiles(self) -> tuple[float | None, float | None, float | None]:
        return self.q1, self.median, self.q3

    @property
    def iqr(self) -> float | None:
        return self.q3 - self.q1 if self.present else None

    def fences(
        self, multiplier: float = IQR_MULTIPLIER
    ) -> tuple[float | None, float | None]:
        """Return the lower and upper IQR fences used to detect outliers."""
        if not self.present:
            return None, None
        return self.q1 - multiplier * self.iqr, self.q3 + multiplier * self.iqr


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each column, interpolated at position ``(n - 1) * p``."""
    by_column = _quantile_weighted_values(
        RankedColumns(df, columns), probabilities, filled=()
    )
    return {
        name: [_clipped_weighted_mean(pairs) for pairs in quantile_pairs]
        for name, quantile_pairs in by_column.items()
    }


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Compute the exact five-number summary of each column."""
    return summarize_cleaning(df, columns)[0]


def summarize_cleaning(
    df: DataFrame,
    columns: Sequence[str],
    filled: Collection[str] = (),
    capped: Collection[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> tuple[dict[str, Summary], dict[str, Summary]]:
    """Return exact summaries after median-imputing ``filled``, and after also capping ``capped``.

    Imputation only shifts ranks and capping preserves them, so one rank lookup on the raw values
    is enough for both.
    """
    if not columns:
        return {}, {}
    ranked = RankedColumns(df, columns)
    after_filling, after_capping = {}, {}
    for name, quantile_pairs in _quantile_weighted_values(
        ranked, (0, 0.25, 0.5, 0.75, 1), filled
    ).items():
        counts = ranked.counts[name], ranked.missing[name]
        after_filling[name] = Summary(
            *counts, *map(_clipped_weighted_mean, quantile_pairs)
        )
        bounds = after_filling[name].fences(multiplier) if name in capped else ()
        after_capping[name] = Summary(
            *counts,
            *(_clipped_weighted_mean(pairs, *bounds) for pairs in quantile_pairs),
        )
    return after_filling, after_capping


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Estimate quantiles in one pass, with a relative rank error of at most ``rank_error``.

    Returns ``(column_name, probability, value_count, estimate)``.
    """
    probability_array = lit([float(probability) for probability in probabilities])
    accuracy = math.ceil(1 / rank_error)
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("value_count"),
            percentile_approx(
                named(name).cast("double"), probability_array, accuracy
            ).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(array(sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(probability_array).alias("place", "probability"))
        .withColumn("estimate", get("estimates", "place"))
        .select("column_name", "probability", "value_count", "estimate")
    )


def approx_filled_summary(
    df: DataFrame, column: str, rank_error: float = DEFAULT_RANK_ERROR
) -> Summary:
    """Summarize a column with an approximate median and post-imputation approximate quartiles."""
    value = named(column).cast("double")
    accuracy = math.ceil(1 / rank_error)
    non_null_count, row_count, minimum, median, maximum = df.agg(
        count(value),
        count("*"),
        F.min(value),
        percentile_approx(value, 0.5, accuracy),
        F.max(value),
    ).first()
    summary = Summary(
        non_null_count, row_count - non_null_count, minimum, None, median, None, maximum
    )
    if not non_null_count:
        return summary
    imputed = coalesce(value, double(median))
    q1, q3 = df.agg(percentile_approx(imputed, [0.25, 0.75], accuracy)).first()[0]
    return replace(summary, q1=q1, q3=q3)


def _quantile_weighted_values(
    ranked: RankedColumns, probabilities: Sequence[float], filled: Collection[str]
) -> dict[str, list[WeightedValues]]:
    weights = {}
    for name, non_null_count in ranked.counts.items():
        imputed_count = ranked.missing[name] if name in filled else 0
        weights[name] = [
            _rank_weights(p, non_null_count, imputed_count) if non_null_count else {}
            for p in probabilities
        ]
    values = ranked.values_at(
        {name: set().union(*ranks) for name, ranks in weights.items()}
    )
    return {
        name: [
            [(values[name, rank], by_rank[rank]) for rank in by_rank]
            for by_rank in quantile_weights
        ]
        for name, quantile_weights in weights.items()
    }


def _clipped_weighted_mean(
    blend: WeightedValues, low: float = -math.inf, high: float = math.inf
) -> float | None:
    """Clip the values to the bounds and return their weighted mean, rounding only at the end."""
    terms = [Fraction(min(max(value, low), high)) * weight for value, weight in blend]
    return float(sum(terms)) if terms else None


def _rank_weights(
    probability: float, non_null_count: int, imputed_count: int
) -> dict[int, Fraction]:
    """Return weights, keyed by rank, that express a quantile as a weighted mean of non-null values.

    The column is treated as also containing ``imputed_count`` copies of its median, which sort
    between the lower and upper halves of the non-null values.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {probability}")
    lower_half = non_null_count // 2
    median_position = Fraction(non_null_count - 1, 2)
    weights = defaultdict(Fraction)
    for index, weight in _interpolation_weights(
        (non_null_count + imputed_count - 1) * Fraction(str(probability))
    ):
        if index < lower_half:
            weights[index] += weight
        elif index >= lower_half + imputed_count:
            weights[index - imputed_count] += weight
        else:
            for rank, median_weight in _interpolation_weights(median_position):
                weights[rank] += weight * median_weight
    return weights


def _interpolation_weights(position: Fraction) -> list[tuple[int, Fraction]]:
    """Return the integer indices around a position and their linear interpolation weights."""
    index, fraction = divmod(position, 1)
    return (
        [(index, 1 - fraction), (index + 1, fraction)]
        if fraction
        else [(index, Fraction(1))]
    )
