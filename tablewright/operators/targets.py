"""Synthetic features and targets with a known ground truth, to test whether models recover it.

Each function also returns the random values it used, so that every row can be verified.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablewright.functions.columns import named
from tablewright.functions.draws import DEFAULT_SEED, normal, uniform
from tablewright.functions.numeric import clip, double, round_even, sigmoid


def linear_signal(
    intercept: float,
    weights: Mapping[str, float],
    centres: Mapping[str, float] | None = None,
) -> Column:
    """Return ``intercept + sum(weight * (column - centre))``, or null if any column is null."""
    centred = {
        name: named(name) - double((centres or {}).get(name, 0)) for name in weights
    }
    return sum(
        (weight * centred[name] for name, weight in weights.items()), double(intercept)
    )


def derive_bounded(
    df: DataFrame,
    key: str,
    name: str,
    signal: Column,
    factor_range: tuple[float, float],
    bounds: tuple[float, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a uniform ``factor`` and ``signal * factor``, clipped to ``bounds`` and rounded."""
    low, high = factor_range
    factor = low + (high - low) * uniform(named(key), f"{name} factor", seed)
    factor_df = df.withColumn("factor", factor)
    return factor_df.withColumn(name, round_even(clip(signal * col("factor"), *bounds)))


def derive_linear_target(
    df: DataFrame,
    key: str,
    name: str,
    signal: Column,
    noise_deviation: float,
    floor: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add Gaussian ``noise`` and ``signal + noise``, to two decimals and no lower than ``floor``."""
    noise_df = df.withColumn(
        "noise", noise_deviation * normal(named(key), f"{name} noise", seed)
    )
    return noise_df.withColumn(
        name, clip(round_even(signal + col("noise"), 2), low=floor)
    )


def derive_logistic_label(
    df: DataFrame,
    key: str,
    name: str,
    logit: Column,
    noise_deviation: float,
    classes: tuple[str, str] = ("No", "Yes"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a binary label that is positive if a uniform ``draw`` is below ``probability``.

    The probability is ``sigmoid(logit + noise)`` with Gaussian noise. A null logit gives a null label.
    """
    negative, positive = classes
    is_positive = col("draw") < col("probability")
    return (
        df.withColumn(
            "noise", noise_deviation * normal(named(key), f"{name} noise", seed)
        )
        .withColumn("draw", uniform(named(key), f"{name} draw", seed))
        .withColumn("probability", sigmoid(logit + col("noise")))
        .withColumn(name, when(is_positive, positive).when(~is_positive, negative))
    )
