"""Null-preserving arithmetic with half-to-even rounding."""

from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    exp,
    lit,
    map_from_arrays,
    nanvl,
    raise_error,
    rint,
    try_element_at,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as the largest number rather than missing."""
    return nanvl(value, lit(None))


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is ``None``."""
    return lit(value).cast("double")


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp values to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = double(low), double(high)
    return when(value < low, low).when(value > high, high).otherwise(value)


def is_outside(value: Column, low: float | None, high: float | None) -> Column:
    """Check whether the value is strictly outside the bounds. Returns false for null."""
    return coalesce((value < double(low)) | (value > double(high)), lit(False))


def round_even(value: Column, digits: int = 0) -> Column:
    """Round half to even."""
    return bround(value, digits) if digits else rint(value)


def round_number(value: float | None, digits: int) -> float | None:
    """Round a Python number like :func:`round_even`, using its decimal rather than binary form."""
    return None if value is None else float(round(Fraction(str(value)), digits))


def to_wide_integer(value: Column) -> Column:
    """Cast to ``decimal(38,0)``, since the product of two row counts can overflow 64 bits."""
    return value.cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact ratio of two counts rounded half to even, or null for a zero denominator.

    Uses integer division because floating-point error can create or hide a rounding tie.
    """
    scaled = to_wide_integer(numerator) * 10**digits
    divisor = when(denominator != 0, to_wide_integer(denominator))
    quotient = call_function("div", scaled, divisor)
    rounds_up = scaled % divisor * 2 + quotient % 2 > divisor
    return (quotient + rounds_up.cast("long")) / 10**digits


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to one decimal place, or 0 for a zero total."""
    return coalesce(round_ratio(count * 100, total, 1), lit(0.0))


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up keys in a small dictionary. Null keys return null; unknown keys fail the job."""
    if not mapping:
        return fail_on_unknown_key(lit(None), key)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return fail_on_unknown_key(try_element_at(lookup_map, key), key)


def fail_on_unknown_key(value: Column, key: Column) -> Column:
    """Return ``value``, or raise an error naming the key if it is null for a non-null key."""
    error = raise_error(concat(lit("unknown key: "), key.cast("string")))
    return coalesce(value, when(key.isNotNull(), error))
