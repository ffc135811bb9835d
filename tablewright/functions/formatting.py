"""Locale-independent value formatting for reports."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    floor,
    format_number,
    greatest,
    isnan,
    least,
    left,
    length,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_replace,
    rint,
    signum,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

MISSING_TEXT = "Missing"
AMOUNT_FORMAT_THRESHOLD = 1000

_LONG_LIMIT = 2.0**63
_SCIENTIFIC_PATTERN = "0.#####E00"
_LIMB_BASE = 10**9


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a value for display, using "Missing" for null and NaN.

    Floats above 1000 are formatted as amounts (12,345.60), and others to six significant digits.
    """
    if not isinstance(data_type, (DoubleType, FloatType)):
        return coalesce(value.cast("string"), lit(MISSING_TEXT))
    number = value.cast("double")
    return (
        when(number.isNull() | isnan(number), MISSING_TEXT)
        .when(F.abs(number) == math.inf, when(number > 0, "inf").otherwise("-inf"))
        .when(number > AMOUNT_FORMAT_THRESHOLD, _format_amount(number))
        .otherwise(format_significant(number))
    )


def format_significant(number: Column) -> Column:
    """Format like C's ``%g`` (six significant digits, no trailing zeros): 37, 52.4843, -1.5e+06."""
    is_small_integer = (number == rint(number)) & (F.abs(number) < 1e6)
    # Wrap the rare general case in a lambda to exclude it from codegen. Otherwise a few numeric
    # columns make the generated code too large for the JVM to compile.
    general_text = transform(
        transform(array(number), _format_scientific), _to_general_notation
    )[0]
    integer_text = substring_index(number.cast("string"), ".", 1)
    return when(is_small_integer, integer_text).otherwise(general_text)


def _format_scientific(number: Column) -> Column:
    # The JVM rounds integer-valued doubles half up, but rounds integer types half to even.
    is_extreme = (F.abs(number) >= _LONG_LIMIT) | (F.abs(number) < sys.float_info.min)
    return (
        when(is_extreme & (number != 0), _format_scientific_exact(number))
        .when(
            number == rint(number),
            _format_with_pattern(number.cast("long"), _SCIENTIFIC_PATTERN),
        )
        .otherwise(_format_with_pattern(number, _SCIENTIFIC_PATTERN))
    )


def _format_scientific_exact(number: Column) -> Column:
    def format_digits(digits: Column) -> Column:
        # The first 12 digits plus a sticky digit for the rest round the same as the full number.
        sticky_digit = when(substr(digits, lit(13)).rlike("[1-9]"), 1).otherwise(0)
        leading = left(digits, lit(12)).cast("long") * 10 + sticky_digit
        parts = split(
            _format_with_pattern(
                leading * signum(number).cast("int"), _SCIENTIFIC_PATTERN
            ),
            "E",
        )
        shift = length(digits) - 13 + least(_binary_exponent(number), lit(0))
        return concat(parts[0], lit("E"), (parts[1].cast("int") + shift).cast("string"))

    return transform(array(_exact_digits(number)), format_digits)[0]


def _binary_exponent(number: Column) -> Column:
    """Return an exponent ``e`` such that ``number = m * 2**e`` for an integer ``m`` under 60 bits."""
    return greatest(floor(log2(F.abs(number))).cast("int") - 54, lit(-1074))


def _exact_digits(number: Column) -> Column:
    """Compute the exact decimal digits of ``m * 2**e``, or of ``m * 5**-e`` if ``e`` is negative.

    Uses long multiplication on nine-digit limbs, least significant first.
    """
    exponent = _binary_exponent(number)
    power = F.abs(exponent)
    base = when(exponent < 0, 5).otherwise(2)
    # The initial multiplication by 1 just splits the mantissa into two limbs.
    full_factors = array_repeat(F.pow(base, 12), (power / 12).cast("int"))
    factors = concat(array(lit(1.0), F.pow(base, power % 12)), full_factors).cast(
        "array<long>"
    )
    mantissa = (F.abs(number) / F.pow(2, exponent)).cast("long")
    zero = lit(0).cast("long")

    def get_carry(value: Column) -> Column:
        return call_function("div", value, lit(_LIMB_BASE))

    def multiply(limbs: Column, factor: Column) -> Column:
        """Multiply each limb and add the carry from the limb below, deferring further carries."""
        current = array_append(limbs, zero)
        lower = array_prepend(limbs, zero)
        return zip_with(
            current, lower, lambda a, b: a * factor % _LIMB_BASE + get_carry(b * factor)
        )

    def prepend_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        digits = concat(
            lpad((total % _LIMB_BASE).cast("string"), 9, "0"), acc["digits"]
        )
        return struct(get_carry(total).alias("carry"), digits.alias("digits"))

    limbs = array_append(aggregate(factors, array(mantissa), multiply), zero)
    result = aggregate(
        limbs, struct(zero.alias("carry"), lit("").alias("digits")), prepend_limb
    )
    return ltrim(result["digits"], lit("0"))


def _to_general_notation(scientific: Column) -> Column:
    exponent = substring_index(scientific, "E", -1).try_cast("int")
    fixed_point = _format_with_pattern(scientific.cast("double"), "0.#########")
    exponential = translate(regexp_replace(scientific, r"E(?=\d)", "E+"), "E", "e")
    return when(exponent.between(-4, 5), fixed_point).otherwise(exponential)


def _format_amount(amount: Column) -> Column:
    """Format with comma thousands separators and two decimal places."""
    # Above 1000, the fractional part has few enough bits that multiplying it by 100 is exact.
    cents = rint((amount - floor(amount)) * 100).cast("long")
    integer_part = floor(amount) + (cents == 100).cast("long")
    decimals = lpad((cents % 100).cast("string"), 2, "0")
    amount_text = concat_ws(".", format_number(integer_part, 0), decimals)
    large_amount_text = regexp_replace(_exact_digits(amount), r"\B(?=(?:\d{3})+$)", ",")
    return when(amount < _LONG_LIMIT, amount_text).otherwise(
        concat(large_amount_text, lit(".00"))
    )


def _format_with_pattern(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))
