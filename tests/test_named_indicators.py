"""Tests for fitting named indicators on data with duplicates. All employee data is synthetic."""

import re
from math import nan

import pytest

from tablewright.plans import employees, preparing
from tablewright.plans.preparing_sql import ENCODE_NAMED_INDICATORS
from tablewright.storage import materialize
from tests.datasets import MESSAGES, add_row_ids, write_tables
from tests.support import assert_matches_sql


def make_employee_rows(department, ids, age=30.0, city="ashton"):
    return [
        (employee_id, age, "Male", department, city, 1.0, 9.0, 3, "No")
        for employee_id in ids
    ]


def encode(spark, folder, rows):
    """Check the output against the reference SQL and return the message with no department."""
    data_dir = write_tables(
        folder, {"employee_records": add_row_ids(rows), "employee_feed": MESSAGES}
    )
    encoded_df = preparing.encode_named_indicators(spark, data_dir)
    assert_matches_sql(encoded_df, data_dir, ENCODE_NAMED_INDICATORS)
    return encoded_df.filter("message_id = 14").first()


def test_departments_are_filtered_to_mode_candidates_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(employees, "materialize", explain_and_materialize)
    rows = (
        make_employee_rows("QA", [1, 2, 3, 3])
        + make_employee_rows("R&D", [4, 5], city="rare")
        + make_employee_rows(None, range(9))
    )
    imputed_row = encode(spark, tmp_path, rows)
    assert (imputed_row.dept_column, imputed_row.indicator_count) == ("Dept_QA", 4)
    (filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert "EqualTo(department,QA)" in filters


@pytest.mark.parametrize(
    ("rows", "commonest"),
    [
        (make_employee_rows("A", [1] * 9) + make_employee_rows("B", [2, 3]), "Dept_B"),
        (
            make_employee_rows("B", [1, 1, 2]) + make_employee_rows("A", [3, 4]),
            "Dept_A",
        ),
        (
            make_employee_rows("A", [1] * 9)
            + make_employee_rows("B", [2] * 8)
            + make_employee_rows("C", [3] * 7)
            + make_employee_rows("", [4]),
            "Dept_",
        ),
        (
            make_employee_rows("A", [None] * 2, age=nan, city=None)
            + make_employee_rows("A", [None], age=None, city=None)
            + make_employee_rows("B", [1])
            + make_employee_rows("B", [1], city="Ashton"),
            "Dept_B",
        ),
    ],
    ids=["copies", "tie", "many rivals", "nulls and repeated ids"],
)
def test_department_mode_is_computed_on_deduplicated_records(
    spark, tmp_path, monkeypatch, rows, commonest
):
    monkeypatch.setattr(preparing, "NAMED_RIVALS", 1)
    assert encode(spark, tmp_path, rows).dept_column == commonest
