from fractions import Fraction

import numpy as np
import pytest

from tablewright.operators import defects
from tablewright.plans import trial_data
from tablewright.plans.employees_sql import RECORDS
from tablewright.sources.tables import EMPLOYEE_FIELDS
from tests.support import read_csv_folder, run_sql


@pytest.fixture
def raw(data_dir):
    query = f"FROM {RECORDS} LEFT JOIN department_offsets USING (department) ORDER BY row_id"
    return run_sql(data_dir, query).to_pandas()


def to_pandas_by_row_id(df):
    return df.toArrow().sort_by("row_id").to_pandas()


def test_sample_exact_flags_and_writes_all_sampled_rows(spark, data_dir, raw, tmp_path):
    actual = to_pandas_by_row_id(
        trial_data.sample_exact(spark, data_dir, str(tmp_path))
    )
    written = to_pandas_by_row_id(spark.read.parquet(str(tmp_path / "sample")))
    assert actual.picked.sum() == 5 * len(raw) // 100
    assert written.equals(
        raw[actual.picked].drop(columns="salary_offset").reset_index(drop=True)
    )


def test_inject_nulls_replaces_only_sampled_values(spark, data_dir, raw):
    actual = to_pandas_by_row_id(trial_data.inject_nulls(spark, data_dir))
    for column, flag_column in trial_data.NULL_MARKERS.items():
        is_sampled = actual[flag_column]
        assert is_sampled.sum() == 6 * len(raw) // 100
        assert actual[column][is_sampled].isna().all()
        assert actual[column][~is_sampled].equals(raw[column][~is_sampled])
    overlap_count = (actual.age_picked & actual.salary_picked).sum()
    assert overlap_count == pytest.approx(0.06**2 * len(raw), rel=0.35, abs=1)


def test_inject_lowercase_changes_only_sampled_cities(spark, data_dir, raw):
    actual = to_pandas_by_row_id(trial_data.inject_lowercase(spark, data_dir))
    assert actual.picked.sum() == 55 * len(raw) // 1000
    assert actual.city.equals(raw.city.mask(actual.picked, raw.city.str.lower()))


def test_inject_outliers_scales_only_sampled_salaries(spark, data_dir, raw):
    actual = to_pandas_by_row_id(trial_data.inject_outliers(spark, data_dir))
    assert actual.picked.sum() == 3 * len(raw) // 266
    assert actual.monthly_salary.equals(
        raw.monthly_salary * np.where(actual.picked, 4.5, 1)
    )


def test_inject_duplicates_copies_distinct_rows_with_sequential_ids(
    spark, data_dir, raw
):
    actual = to_pandas_by_row_id(trial_data.inject_duplicates(spark, data_dir))
    fields = list(EMPLOYEE_FIELDS)
    duplicates = actual[actual.is_copy]
    originals = actual[~actual.is_copy]
    assert list(originals.row_id) == list(originals.source_row_id) == list(raw.row_id)
    assert list(duplicates.row_id - raw.row_id.max()) == list(
        range(1, len(raw) // 60 + 1)
    )
    assert duplicates.source_row_id.is_unique
    source_rows = raw.set_index("row_id").loc[actual.source_row_id, fields]
    assert actual[fields].equals(source_rows.reset_index(drop=True))


def test_experience_is_derived_from_age_and_reported_factor(spark, data_dir, raw):
    actual = to_pandas_by_row_id(trial_data.derive_experience(spark, data_dir))
    assert actual.factor.between(0.25, 0.85, inclusive="left").all()
    assert actual.derived_experience.equals(
        (actual.factor * (raw.age - 21)).clip(0, 35).round()
    )


def test_salary_is_derived_from_weighted_features_and_reported_noise(
    spark, data_dir, raw
):
    actual = to_pandas_by_row_id(trial_data.derive_salary_target(spark, data_dir))
    features = raw[["years_experience", "performance_score", "salary_offset"]]
    expected = features @ [950, 2200, 1] + 32000
    assert actual.expected_salary.equals(expected)
    assert actual.derived_salary.equals(
        (expected + actual.noise).round(2).clip(lower=20000)
    )
    assert actual.noise.std() == pytest.approx(4000, rel=3 / len(raw) ** 0.5)


def test_attrition_is_derived_from_logit_and_reported_draws(spark, data_dir, raw):
    actual = to_pandas_by_row_id(trial_data.derive_attrition_label(spark, data_dir))
    logit = (raw[["performance_score", "years_experience"]] - [3, 8]) @ [
        -0.65,
        -0.09,
    ] - 1.3
    assert np.allclose(actual.base_logit, logit, equal_nan=True)
    odds = actual.probability / (1 - actual.probability)
    assert np.allclose(np.log(odds), logit + actual.noise, equal_nan=True)
    assert actual.derived_attrition.isna().equals(raw.years_experience.isna())
    assert (actual.derived_attrition == "Yes").equals(actual.draw < actual.probability)
    assert actual.noise.std() == pytest.approx(0.65, rel=3 / len(raw) ** 0.5)


def test_inject_all_defects_matches_individual_injections(spark, sample_dir, tmp_path):
    dirty = to_pandas_by_row_id(
        trial_data.inject_all_defects(spark, sample_dir, str(tmp_path))
    )
    with_nulls = to_pandas_by_row_id(
        trial_data.inject_nulls(spark, sample_dir)
    ).set_index("row_id")
    cities = (
        to_pandas_by_row_id(trial_data.inject_lowercase(spark, sample_dir))
        .set_index("row_id")
        .city
    )
    source_ids = to_pandas_by_row_id(
        trial_data.inject_duplicates(spark, sample_dir)
    ).source_row_id
    expected = with_nulls.assign(city=cities).loc[source_ids].reset_index()
    assert dirty[["age", "department", "city"]].equals(
        expected[["age", "department", "city"]]
    )
    factor_counts = (
        (dirty.monthly_salary / expected.monthly_salary).round(9).value_counts()
    )
    assert set(factor_counts.index) == {1, 4.5}
    duplicated_df = trial_data.inject_duplicates(spark, sample_dir)
    outliers_df = defects.inject_outliers(
        duplicated_df, "row_id", "monthly_salary", Fraction(3, 266), 4.5
    )
    is_sampled = to_pandas_by_row_id(outliers_df).picked
    assert is_sampled.sum() == 3 * len(dirty) // 266
    assert factor_counts[4.5] == (is_sampled & expected.monthly_salary.notna()).sum()
    assert len(read_csv_folder(tmp_path / "dirty")[1]) == len(dirty)


@pytest.mark.parametrize(
    "job", [trial_data.sample_exact, trial_data.inject_all_defects]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
