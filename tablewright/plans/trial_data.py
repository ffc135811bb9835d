"""Test data with known ground truth: samples, injected defects and synthetic targets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.numeric import round_even
from tablewright.operators import defects, targets
from tablewright.operators.sampling import mark_sample
from tablewright.plans.employees import (
    LEFT,
    SALARY,
    STAYED,
    records,
    load_records_with_offsets,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import EMPLOYEE_FIELDS

# The fraction of rows to sample or inject with each defect, and the outlier multiplier.
SAMPLE_SHARE = 0.05
NULL_SHARE = 0.06
LOWERCASE_SHARE = 0.055
DUPLICATE_SHARE = Fraction(1, 60)
OUTLIER_SHARE = Fraction(3, 266)
OUTLIER_FACTOR = 4.5

SALARY_FLOOR = 20000

NULL_MARKERS = {
    "age": "age_picked",
    "monthly_salary": "salary_picked",
    "years_experience": "experience_picked",
    "department": "department_picked",
}


def sample_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag exactly 5% of the export's rows and write them, with all columns, to "sample"."""
    output = OutputFolder.for_job(spark, "sample_exact", data_dir, output_dir)
    flagged_df = mark_sample(records(spark, data_dir), "row_id", SAMPLE_SHARE)
    output.write_table("sample", flagged_df.filter("picked").drop("picked"))
    return flagged_df.select("row_id", "employee_id", "picked")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set exactly 6% of the values in each of four columns to null, to test imputation."""
    nulled_df = defects.inject_nulls(
        records(spark, data_dir), "row_id", NULL_MARKERS, NULL_SHARE
    )
    return nulled_df.select(
        "row_id", "employee_id", *NULL_MARKERS, *NULL_MARKERS.values()
    )


def inject_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase exactly 5.5% of the city values, to test text normalization."""
    cities_df = records(spark, data_dir).select("row_id", "employee_id", "city")
    return defects.inject_lowercase(cities_df, "row_id", "city", LOWERCASE_SHARE)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a duplicate of 1 in 60 rows, to test deduplication."""
    duplicated_df = defects.inject_duplicates(
        records(spark, data_dir), "row_id", DUPLICATE_SHARE
    )
    return duplicated_df.select("row_id", "is_copy", "source_row_id", *EMPLOYEE_FIELDS)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply 3 in 266 salaries by 4.5, to test outlier handling."""
    salaries_df = records(spark, data_dir).select("row_id", "employee_id", SALARY)
    return defects.inject_outliers(
        salaries_df, "row_id", SALARY, OUTLIER_SHARE, OUTLIER_FACTOR
    )


def inject_all_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject all four defects and write CSV to "dirty", to test preparation end to end.

    Duplicates are injected after nulls and lowercasing, so they inherit those defects. Outliers
    are injected last, so they can make a duplicate differ from its source row.
    """
    output = OutputFolder.for_job(spark, "inject_all_defects", data_dir, output_dir)
    dirty_df = (
        records(spark, data_dir)
        .transform(defects.inject_nulls, "row_id", NULL_MARKERS, NULL_SHARE)
        .transform(defects.inject_lowercase, "row_id", "city", LOWERCASE_SHARE)
        .select("row_id", *EMPLOYEE_FIELDS)
        .transform(defects.inject_duplicates, "row_id", DUPLICATE_SHARE)
        .transform(
            defects.inject_outliers, "row_id", SALARY, OUTLIER_SHARE, OUTLIER_FACTOR
        )
        .select("row_id", *EMPLOYEE_FIELDS)
    )
    output.write_csv("dirty", dirty_df.drop("row_id"))
    return dirty_df


def derive_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate experience as a random fraction of the years since age 21, capped at 35."""
    derived_df = targets.derive_bounded(
        records(spark, data_dir),
        "row_id",
        "derived_experience",
        signal=col("age") - 21,
        factor_range=(0.25, 0.85),
        bounds=(0, 35),
    )
    return derived_df.select("row_id", "employee_id", "factor", "derived_experience")


def derive_salary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a salary target that is linear in experience, rating and department, plus noise."""
    base_salary = targets.linear_signal(
        32000, {"years_experience": 950, "performance_score": 2200}
    )
    expected_df = load_records_with_offsets(spark, data_dir).select(
        "row_id", (base_salary + col("salary_offset")).alias("expected_salary")
    )
    return targets.derive_linear_target(
        expected_df,
        "row_id",
        "derived_salary",
        signal=col("expected_salary"),
        noise_deviation=4000,
        floor=SALARY_FLOOR,
    )


def derive_attrition_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an attrition label whose odds decrease with rating and experience."""
    logit = targets.linear_signal(
        -1.3,
        weights={"performance_score": -0.65, "years_experience": -0.09},
        centres={"performance_score": 3, "years_experience": 8},
    )
    logits_df = records(spark, data_dir).select(
        "row_id", round_even(logit, 9).alias("base_logit")
    )
    return targets.derive_logistic_label(
        logits_df,
        "row_id",
        "derived_attrition",
        logit=col("base_logit"),
        noise_deviation=0.65,
        classes=(STAYED, LEFT),
    )
