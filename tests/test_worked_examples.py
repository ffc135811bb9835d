"""Test jobs on five synthetic employees against manually calculated expected values."""

import math

import pytest

from tablewright.plans import cleaning, monitoring
from tests.datasets import day, add_row_ids, write_tables
from tests.support import assert_rows

# The null salary is imputed as 25, giving Q1 = 20 and Q3 = 30, so 1000 is capped at 45.
EMPLOYEES = [
    (1, 20.0, "Male", "QA", "ashton", 1.0, 10.0, 1, "No"),
    (2, 30.0, "Male", "QA", " ASHTON", 1.0, 20.0, 2, "No"),
    (3, 40.0, "Female", "IT", "Birk", 1.0, 30.0, 3, "Yes"),
    (4, 50.0, "Female", "IT", "Birk", 1.0, 1000.0, 4, "No"),
    (5, 60.0, "Female", None, "Birk", 1.0, None, 5, "Yes"),
]
SCORES = [
    *(
        ("a", n, day(1), *pair)
        for n, pair in enumerate([(1, 0.9), (0, 0.6), (1, 0.5)], start=1)
    ),
    ("a", 4, day(1), 0, 0.1),
    ("a", 404, day(1), 1, 0.4),
    ("b", 1, day(1), 1, 0.7),
]
ESTIMATES = [
    ("c", 1, day(1), 10.0, 13.0),
    ("c", 2, day(1), 20.0, 16.0),
    ("c", 5, day(1), 30.0, 30.0),
]
CURRENT = [(8, 55.0, *EMPLOYEES[0][2:-1]), (9, 70.0, "Other", *EMPLOYEES[4][3:-1])]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "employee_records": add_row_ids([*EMPLOYEES, EMPLOYEES[0]]),
        "employee_outcomes": EMPLOYEES,
        "current_employees": CURRENT,
        "attrition_scores": add_row_ids(SCORES),
        "salary_estimates": add_row_ids(ESTIMATES),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_cleaned_salary_statistics(spark, folder):
    result_df = cleaning.describe_numeric(spark, folder).filter(
        "feature = 'monthly_salary'"
    )
    stddev = math.sqrt((256 + 36 + 16 + 361 + 1) / 4)
    assert_rows(
        result_df, [("monthly_salary", 5, 26.0, stddev, 10.0, 20.0, 25.0, 30.0, 45.0)]
    )
    result_df = cleaning.scale_audit(spark, folder).filter("feature = 'monthly_salary'")
    assert_rows(result_df, [("monthly_salary", 10.0, 45.0, 26.0, 0.0, 1.0, 0.46)])
    raw = (5, 10.0, 20.0, 30.0, 10.0, 30.0, 1)
    capped = (5, 20.0, 25.0, 30.0, 10.0, 45.0, 0)
    assert_rows(
        cleaning.salary_box_stats(spark, folder), [("raw", *raw), ("capped", *capped)]
    )


def test_classification_metrics_and_decision_thresholds(spark, folder):
    assert_rows(
        monitoring.classification_metrics(spark, folder),
        [("a", 5, 40.0, 50.0, 33.3, 40.0), ("b", 1, 100.0, 100.0, 100.0, 100.0)],
    )
    assert_rows(
        monitoring.classifier_metrics_by_city(spark, folder).filter("model_name = 'a'"),
        [
            ("a", "Ashton", 0, 1, 0, 1, 50.0, 50.0, 100.0, 66.7),
            ("a", "Birk", 1, 0, 1, 0, 50.0, 0.0, 0.0, 0.0),
            ("a", None, 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    result_df = monitoring.decision_thresholds(spark, folder).filter("model_name = 'a'")
    assert_rows(result_df, [("a", 0.4, 1, 1, 0, 3, 75.0, 100.0, 85.7, 40.0)])


def test_regression_errors_and_best_model_selection(spark, folder):
    assert_rows(
        monitoring.regression_errors_by_department(spark, folder),
        [("c", "QA", 2, 3.5, 12.5, 3.54, 0.5), ("c", None, 1, 0.0, 0.0, 0.0, 1.0)],
    )
    expected_best_models = [("classification", "b", 100.0), ("regression", "c", 0.875)]
    assert_rows(monitoring.best_models(spark, folder), expected_best_models)


def test_numeric_and_categorical_feature_drift(spark, folder):
    drift = {
        row.feature: row[1:]
        for row in monitoring.feature_drift(spark, folder).collect()
    }
    assert drift["age"] == pytest.approx((5, 2, 0, 0, 1, 0.8))
    assert drift["gender"] == pytest.approx((5, 2, 0, 0, 1, 0.6))
    assert drift["department"] == pytest.approx((4, 1, 1, 1, 0, 0.5))
