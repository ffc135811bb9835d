"""Tests that the approximate jobs stay within their stated error bounds."""

import numpy as np
import pytest
from tablewright.operators.distributions import density
from tablewright.plans import cleaning, monitoring, profiles
from tablewright.plans.employees_sql import CLEANED_RECORDS
from tablewright.plans.monitoring_sql import SCORES
from tablewright.plans.preparing_sql import PREPARE_SCALED
from tablewright.plans.profiles_sql import PROFILE_COLUMNS
from tests.support import compute_pairwise_auc, create_value_table, run_sql


def stage(data_dir, cte_name):
    return run_sql(
        data_dir, f"WITH {CLEANED_RECORDS} FROM {cte_name} ORDER BY row_id"
    ).to_pandas()


def assert_near_rank(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def compute_exact_density(values):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    raw_pdf = stage(data_dir, "raw")
    rows = profiles.approx_quantiles(spark, data_dir).collect()
    assert len({(row.column_name, row.pct) for row in rows}) == 28
    for column_name, percentile, count, estimate in rows:
        assert count == raw_pdf[column_name].count()
        assert_near_rank(estimate, raw_pdf[column_name].dropna(), percentile / 100)


def test_capping_uses_reported_quantile_estimates(spark, data_dir):
    salaries = stage(data_dir, "kept").monthly_salary
    result_pdf = (
        cleaning.approx_salary_capping(spark, data_dir).orderBy("row_id").toPandas()
    )
    ((median, q1, q3),) = set(
        zip(result_pdf.median_used, result_pdf.q1_used, result_pdf.q3_used)
    )
    imputed = salaries.fillna(median)
    iqr_margin = 1.5 * (q3 - q1)
    assert_near_rank(median, salaries.dropna(), 0.5)
    assert_near_rank(q1, imputed, 0.25)
    assert_near_rank(q3, imputed, 0.75)
    assert list(result_pdf.monthly_salary) == list(
        imputed.clip(q1 - iqr_margin, q3 + iqr_margin)
    )


def test_all_null_columns_have_null_estimates(spark, barren_dir):
    age_rows = (
        profiles.approx_quantiles(spark, barren_dir)
        .where("column_name = 'age'")
        .collect()
    )
    assert [row[2:] for row in age_rows] == [(0, None)] * 7
    assert {
        row[2:] for row in cleaning.approx_salary_capping(spark, barren_dir).collect()
    } == {(None,) * 4}
    assert cleaning.approx_salary_density(spark, barren_dir).isEmpty()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    profile = run_sql(data_dir, PROFILE_COLUMNS).to_pylist()
    exact_counts = {row["column_name"]: row["distinct_count"] for row in profile}
    exact_counts["record"] = len(stage(data_dir, "kept"))
    rows = profiles.approx_distinct_counts(spark, data_dir).collect()
    assert {row.column_name: row.estimate for row in rows} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_empty_table_has_no_distinct_values(spark, empty_dir):
    rows = profiles.approx_distinct_counts(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, 0)] * 10


def test_salary_density_is_within_plotting_tolerance(spark, data_dir):
    values = run_sql(data_dir, PREPARE_SCALED)["monthly_salary"].to_numpy()
    result_pdf = (
        cleaning.approx_salary_density(spark, data_dir).orderBy("point_no").toPandas()
    )
    exact_density = compute_exact_density(values)
    assert list(result_pdf.x) == [i / 199 for i in range(200)]
    assert np.abs(result_pdf.density - exact_density).max() < 1e-4 * exact_density.max()
    assert np.allclose(result_pdf.scaled_count, result_pdf.density * len(values) / 15)


def test_exact_density_preserves_precision_in_tails(spark):
    values = np.append(np.random.default_rng(0).normal(size=5000).round(1), 1000.0)
    result_pdf = (
        density(create_value_table(spark, values, "double"), "value")
        .orderBy("point_no")
        .toPandas()
    )
    assert np.allclose(
        result_pdf.density, compute_exact_density(values), rtol=1e-9, atol=1e-300
    )


def test_roc_auc_of_logged_scores_is_within_tolerance(spark, data_dir):
    logs_by_model = dict(
        list(run_sql(data_dir, f"FROM {SCORES}").to_pandas().groupby("model_name"))
    )
    rows = monitoring.approx_roc_auc(spark, data_dir).collect()
    assert {row.model_name for row in rows} == set(logs_by_model)
    for model_name, positives, negatives, estimate in rows:
        log_pdf = logs_by_model[model_name]
        assert (positives, negatives) == (
            log_pdf.truth.sum(),
            (1 - log_pdf.truth).sum(),
        )
        assert estimate == pytest.approx(
            compute_pairwise_auc(log_pdf.truth, log_pdf.score), abs=0.002
        )
