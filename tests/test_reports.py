"""Tests for the number of table scans in the preparation report. All employee data is synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from tablewright.operators.rows import sample_rows_by_condition
from tests.datasets import write_tables
from tests.support import assert_rows, create_value_table, with_read_counter


@pytest.mark.parametrize(
    ("condition", "keys", "passes"),
    [("id % 7 = 3", [3, 10], 1), ("id IN (5, 2999)", [5, 2999], 2), ("id < 0", [], 2)],
)
def test_sampling_rescans_only_for_rare_conditions(spark, condition, keys, passes):
    rows_read = spark.sparkContext.accumulator(0)
    df = with_read_counter(spark.range(2999, -1, -1, 3), rows_read)
    sample_df = sample_rows_by_condition(df, "id", [expr(condition), lit(True)])
    assert rows_read.value == passes * 3000
    assert_rows(sample_df, list(enumerate([*keys, 0, 1], start=1)))


def test_sampling_handles_duplicate_keys_and_null_conditions(spark):
    df = create_value_table(spark, [None, 1, 1], "int")
    sample_df = sample_rows_by_condition(
        df.union(df), "key", [col("value") == 1, lit(True)]
    )
    assert_rows(sample_df, [(1, 1, 1), (2, 0, None)] * 2)
