import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tablewright.operators import order_statistics
from tablewright.operators.order_statistics import RankedColumns
from tablewright.operators.quantiles import quantiles, summarize, summarize_cleaning
from tablewright.storage import create_local_table
from tests.support import create_value_table

PROBABILITIES = [0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1]


def create_table_from_columns(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_table(spark, zip(*columns.values(), strict=True), schema)


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = create_value_table(spark, [1.0, 2.0, 3.0, 10.0, None, math.nan], "double")
    summary = summarize(df, ["value"])["value"]
    assert (summary.q1, summary.median, summary.q3) == (1.75, 2.5, 4.75)
    assert (summary.present, summary.missing) == (4, 2)


@pytest.mark.parametrize("buckets_per_split", [4, order_statistics.BUCKETS_PER_SPLIT])
def test_quantiles_are_exact_across_distributions(
    spark, monkeypatch, buckets_per_split
):
    monkeypatch.setattr(order_statistics, "BUCKETS_PER_SPLIT", buckets_per_split)
    rng, num_rows = np.random.default_rng(0), 3000
    columns = {
        "bell": rng.normal(0, 1, num_rows),
        "narrow": 1e9 + rng.random(num_rows) * 1e-3,
        "vast": rng.choice([-1, 1], num_rows)
        * 10.0 ** rng.uniform(-300, 300, num_rows),
        "hot": np.where(
            rng.random(num_rows) < 0.34, 50.0, 50 + rng.normal(0, 1e-6, num_rows)
        ),
        "zeros": rng.choice([0.0, -0.0, 5e-324], num_rows),
    }
    actual = quantiles(
        create_table_from_columns(spark, columns), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-11, abs=0
        )
        assert actual[name][4] == np.median(values)


def test_summarize_cleaning_matches_imputed_and_capped_quantiles(spark):
    rng = np.random.default_rng(1)
    num_rows = 14
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    columns = {
        f"gaps{n}": [*rng.random(num_rows - n), *[math.nan] * n]
        for n in range(num_rows)
    }
    columns["quartile_beside_outlier"] = [5.0] * 10 + [100.0] * 4
    stages = summarize_cleaning(
        create_table_from_columns(spark, columns), list(columns), columns, columns
    )
    for name, values in columns.items():
        imputed = np.nan_to_num(values, nan=np.nanmedian(values))
        for summaries, column in zip(
            stages, (imputed, imputed.clip(*stages[0][name].fences()))
        ):
            actual = astuple(summaries[name])[2:]
            assert actual == pytest.approx(
                np.quantile(column, probabilities), rel=1e-14
            )


def test_integers_beyond_double_precision_are_ranked_exactly(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "BUCKETS_PER_SPLIT", 4)
    values = [-(2**63), *range(2**63 - 3000, 2**63)]
    ranked = RankedColumns(create_value_table(spark, values, "long"), ["value"], "long")
    ranks = [0, 1, 777, 2999, 3000]
    assert ranked.values_at({"value": ranks}) == {
        ("value", rank): values[rank] for rank in ranks
    }


def test_columns_are_ranked_independently_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "SPLITS_PER_PASS", 1)
    df = spark.range(100_000).withColumn("odd", when(col("id") % 2 == 1, col("id")))
    ranked = RankedColumns(df, ["id", "odd"])
    actual = ranked.values_at({"id": [60_003], "odd": [30_001]})
    assert actual == {("id", 60_003): 60_003, ("odd", 30_001): 60_003}
    with pytest.raises(IndexError):
        ranked.values_at({"odd": [50_000]})
