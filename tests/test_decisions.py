import numpy as np
import pandas as pd
import pytest
from tablewright.plans import decisions
from tablewright.plans.employees_sql import nan_to_null
from tablewright.sources.outputs import OutputFolder
from tests import brute_force
from tests.datasets import write_tables
from tests.support import assert_rows, to_pandas_by_employee_id, run_sql


def test_risk_list_is_ranked_by_refitted_best_model(spark, tmp_path):
    # The rating alone determines the label, so all models tie and the first (logistic) is selected.
    labelled = [
        (
            n,
            20.0 + n % 7,
            "Male",
            "QA",
            "Ashton",
            n % 5 + 0.0,
            90.0 + n % 3,
            1 + n % 2,
            label,
        )
        for n, label in enumerate(["No", "Yes"] * 30)
    ]
    current = [(100 + n, *labelled[n % 4][1:-1]) for n in range(8)]
    unseen_gender_row = (200, 30.0, "Other", *current[0][3:])
    tables = {
        "employee_outcomes": labelled,
        "current_employees": [*current, unseen_gender_row],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    actual = decisions.attrition_risk_list(spark, data_dir, str(tmp_path))

    scores = brute_force.compute_current_scores(data_dir)
    ranked = enumerate(
        sorted(scores, key=lambda n: (-round(scores[n], 12), n)), start=1
    )
    expected = [
        (int(n), "Logistic Regression", scores[n], int(n % 2), rank)
        for rank, n in ranked
    ]
    assert_rows(actual, expected)
    assert len(pd.read_parquet(tmp_path / "comparison" / "metrics")) == 4
    assert list(pd.read_parquet(tmp_path / "quarantine").employee_id) == [200]


def test_cross_validation_excludes_test_fold_from_fitting(spark, sample_dir, tmp_path):
    rows = run_sql(
        sample_dir, "SELECT DISTINCT * FROM employee_outcomes ORDER BY 1 LIMIT 300"
    )
    employees = [tuple(row.values()) for row in rows.to_pylist()]
    data_dir = write_tables(tmp_path / "data", {"employee_outcomes": employees})
    actual = decisions.cross_validate_attrition(
        spark, data_dir, str(tmp_path)
    ).toPandas()

    positives, negatives = (
        [e for e in employees if e[-1] == label] for label in ("Yes", "No")
    )
    test_rows = sorted(positives[1::5] + negatives[1::5])
    train_rows = [employee for employee in employees if employee not in test_rows]
    tables = {
        "employee_outcomes": train_rows,
        "current_employees": [e[:-1] for e in test_rows],
    }
    fold_dir = write_tables(tmp_path / "fold", tables)
    train = brute_force.load_attrition_examples(fold_dir)
    test = brute_force.load_current_examples(fold_dir)
    y_test = np.array(
        [employee[-1] == "Yes" for employee in test_rows if employee[0] in test.ids]
    )
    for row in actual[actual.fold_no == 2].itertuples():
        weights = brute_force.fit_logistic_weights(
            train.features, train.labels, row.c_value
        )
        probs = brute_force.predict_logistic_scores(weights, test.features)
        assert (row.train_rows, row.test_rows) == (len(train_rows), len(y_test))
        assert row.log_loss == pytest.approx(
            -np.log(np.where(y_test, probs, 1 - probs)).mean()
        )

    mean_losses = actual.groupby("c_value").log_loss.mean()
    assert np.allclose(actual.mean_log_loss, mean_losses[actual.c_value])
    assert set(actual.c_value[actual.is_best]) == {mean_losses.idxmin()}
    _, features, labels = brute_force.load_attrition_examples(data_dir)
    _, saved_model = decisions.load_artifacts(OutputFolder(spark, str(tmp_path)))
    refitted = brute_force.fit_logistic_weights(features, labels, mean_losses.idxmin())
    assert [*saved_model.coefficients, saved_model.intercept] == pytest.approx(
        refitted, abs=1e-8
    )


def test_salary_review_matches_least_squares_reference(spark, data_dir):
    _, features, labels = brute_force.load_salary_examples(data_dir)
    coefficients, intercept = brute_force.fit_least_squares(features, labels)
    current = brute_force.load_current_examples(data_dir)
    no_attrition_features = np.insert(
        np.delete(current.features, 3, axis=1), 4, 0, axis=1
    )
    expected = no_attrition_features @ coefficients + intercept
    raw = run_sql(
        data_dir, f"SELECT DISTINCT * FROM {nan_to_null('current_employees')}"
    )
    salaries = (
        raw.to_pandas().set_index("employee_id").monthly_salary[current.ids].to_numpy()
    )
    q1, q3 = np.nanquantile(salaries - expected, [0.25, 0.75])
    low = expected + q1 - 1.5 * (q3 - q1)
    high = expected + q3 + 1.5 * (q3 - q1)

    actual = to_pandas_by_employee_id(decisions.salary_review(spark, data_dir))
    assert list(actual.employee_id) == list(current.ids)
    expected_values = np.column_stack([salaries, expected, low, high])
    assert np.allclose(actual.iloc[:, 1:5], expected_values, rtol=1e-8, equal_nan=True)
    cases = [np.isnan(salaries), salaries < low, salaries > high]
    assert list(actual.pay_status) == list(
        np.select(cases, ["missing", "low", "high"], "within")
    )


@pytest.mark.parametrize(
    "job",
    [
        decisions.attrition_risk_list,
        decisions.cross_validate_attrition,
        decisions.salary_review,
    ],
)
def test_insufficient_training_data_returns_no_rows(spark, barren_dir, empty_dir, job):
    assert job(spark, barren_dir).isEmpty() and job(spark, empty_dir).isEmpty()
