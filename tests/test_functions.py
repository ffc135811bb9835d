import math
import random
import struct
import sys
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tablewright.functions import draws, numeric, text
from tablewright.functions.formatting import format_cell
from tablewright.storage import create_local_table
from tests.support import create_value_table, collect_in_key_order

LETTERS_AND_MARKS = "abzABZ éÉøßǆǅДд霧 3'-.,`$\\" + text.WHITE_SPACE


def evaluate(spark, function, values, data_type):
    return collect_in_key_order(
        create_value_table(spark, values, data_type), function(col("value"))
    )


def test_normalize_text_capitalizes_after_any_uncased_character(spark):
    raw = [
        "o'fallon",
        "WINSTON-SALEM",
        "3rd st",
        "\tx\n",
        "St. Mary",
        "McAvrin",
        "  ",
        None,
    ]
    expected = [
        "O'Fallon",
        "Winston-Salem",
        "3Rd St",
        "X",
        "St. Mary",
        "Mcavrin",
        "",
        None,
    ]
    assert evaluate(spark, text.normalize_text, raw, "string") == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(LETTERS_AND_MARKS, max_size=12), min_size=100, max_size=100))
def test_text_functions_match_python_string_methods(spark, values):
    def apply_text_functions(value):
        return F.struct(text.normalize_text(value), text.is_lower(value))

    expected = [(value.strip().title(), value.islower()) for value in values]
    assert evaluate(spark, apply_text_functions, values, "string") == expected


def test_normalize_text_handles_very_long_strings(spark):
    values = ["Ab " * 100_000 + "Cd", "ab-" * 100_000, "a" + " " * 100_000 + "b "]
    expected = [value.strip().title() for value in values]
    assert evaluate(spark, text.normalize_text, values, "string") == expected


def test_format_cell_uses_exact_binary_value(spark):
    rng = random.Random(1)
    ties = [
        1000.005,
        1000.125,
        1000.375,
        0.1234565,
        100.0625,
        -100000.5,
        -1234565.0,
        -999999.5,
    ]
    edge_cases = [
        0.0,
        -0.0,
        1000.0,
        1000.001,
        999.9999,
        1999.999,
        1e-4,
        9.999996e-5,
        -1e100,
    ]
    typical = [round(rng.uniform(-3000, 3000), rng.randrange(6)) for _ in range(3000)]
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    huge = [
        2.0**63,
        -(2.0**63),
        2.0**70 - 2.0**17,
        -1.234565e20,
        sys.float_info.max,
        math.inf,
    ]
    tiny = [5e-324, -1e-320, 1.234565e-308, 9.999996e-310, sys.float_info.min]
    non_nan = [value for value in random_doubles if not math.isnan(value)]
    values = [*ties, *edge_cases, 2e15 + 0.25, *typical, *non_nan, *huge, *tiny]
    expected = [format(value, ",.2f" if value > 1000 else "g") for value in values]
    values += [None, math.nan]
    actual = evaluate(
        spark, lambda value: format_cell(value, DoubleType()), values, "double"
    )
    assert actual == [*expected, "Missing", "Missing"]


def test_clip_preserves_nulls_and_accepts_single_bound(spark):
    values = [None, 0.0, 3.0, 9.0]
    assert evaluate(spark, lambda c: numeric.clip(c, 1, 5), values, "double") == [
        None,
        1,
        3,
        5,
    ]
    assert evaluate(spark, lambda c: numeric.clip(c, low=1), values, "double") == [
        None,
        1,
        3,
        9,
    ]


def test_is_outside_is_false_for_boundary_values(spark):
    values = [None, 0.9, 1.0, 5.0, 5.1]
    actual = evaluate(
        spark, lambda value: numeric.is_outside(value, 1, 5), values, "double"
    )
    assert actual == [False, True, False, False, True]


def test_percentage_uses_exact_half_even_rounding(spark):
    pairs = [(part, total) for total in (7, 16, 2000) for part in range(total + 1)]
    pairs.append((10**15 + 1, 2 * 10**18))
    rows = [(key, *pair) for key, pair in enumerate(pairs)]
    df = create_local_table(spark, rows, "key long, a long, b long")
    expected = [float(round(Fraction(100 * part, total), 1)) for part, total in pairs]
    assert collect_in_key_order(df, numeric.percentage(col("a"), col("b"))) == expected


def test_lookup_raises_on_unknown_key(spark):
    def lookup_offset(key):
        return numeric.lookup(key, {"IT": 8, "HR": -2})

    assert evaluate(spark, lookup_offset, ["HR", None, "IT"], "string") == [-2, None, 8]
    with pytest.raises(SparkRuntimeException, match="unknown key: it"):
        evaluate(spark, lookup_offset, ["it"], "string")


def test_random_draws_match_distribution_and_are_uncorrelated(spark):
    key = col("id")
    columns = [
        draws.uniform(key, "a"),
        draws.normal(key, "a"),
        draws.uniform(key, "b"),
        draws.uniform(key, "a", seed=7),
        draws.uniform(key + 1, "a"),
        key,
    ]
    samples = np.array(spark.range(200_000).select(columns).toArrow().columns)
    assert np.abs(np.sort(samples[0]) - np.linspace(0, 1, 200_000)).max() < 0.005
    assert np.quantile(samples[1], [0.02275, 0.5, 0.84134]) == pytest.approx(
        [-2, 0, 1], abs=0.02
    )
    assert np.abs(np.corrcoef(samples) - np.eye(len(columns))).max() < 0.01
