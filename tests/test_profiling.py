import pytest

from tablewright.operators.distributions import histogram
from tests.support import create_value_table


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    df = create_value_table(
        spark, [20.0, 29.999999999999996, 30.0, 70.0, None], "double"
    )
    counts = [row.row_count for row in sorted(histogram(df, "value").collect())]
    assert counts == [1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1]
