"""Profiling jobs for the raw tables, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from tablewright.operators import categories, distributions, profiling, quantiles
from tablewright.operators.duplicates import find_duplicate_records
from tablewright.operators.outliers import outlier_rows
from tablewright.plans.employees import (
    CATEGORIES,
    NUMBERS,
    SALARY,
    SCALED,
    load_outcomes,
    records,
)
from tablewright.sources.tables import EMPLOYEE_FIELDS, read_table
from tablewright.storage import create_local_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
_PROBABILITIES = [percent / 100 for percent in PERCENTS]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and exact distinct counts for each column of the export."""
    return profiling.profile(records(spark, data_dir), EMPLOYEE_FIELDS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and record counts, for sizing encoding and deduplication."""
    return profiling.approx_distinct_counts(records(spark, data_dir), EMPLOYEE_FIELDS)


def rank_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that contain nulls by descending null count."""
    return profiling.rank_missing(records(spark, data_dir), EMPLOYEE_FIELDS)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated record in the export with its number of extra copies."""
    return find_duplicate_records(records(spark, data_dir), "row_id").select(
        col("row_id").alias("first_row_id"), "employee_id", "surplus_copies"
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city spelling, its normalized form and the sort rank of both."""
    variants_df = categories.spelling_variants(records(spark, data_dir), "city")
    return variants_df.withColumnsRenamed({"raw": "raw_city", "clean": "clean_city"})


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for each categorical column; rank 1 is the mode."""
    return categories.ranked_value_counts(records(spark, data_dir), CATEGORIES)


def label_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding of each gender and attrition value."""
    return categories.category_codes(records(spark, data_dir), SCALED.label_encoded)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition class distribution and baseline accuracy for labelled employees."""
    balance_df = categories.class_balance(load_outcomes(spark, data_dir), "attrition")
    return balance_df.withColumnRenamed("row_count", "employees")


def numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians, quartiles and tail percentiles of the raw numeric columns."""
    values = quantiles.quantiles(records(spark, data_dir), NUMBERS, _PROBABILITIES)
    return create_local_table(
        spark,
        [
            (name, *point)
            for name in NUMBERS
            for point in zip(PERCENTS, values[name], strict=True)
        ],
        "column_name string, pct int, quantile_value double",
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw numeric percentiles in one pass, with a rank error of at most 0.05%."""
    estimates_df = quantiles.approx_quantiles(
        records(spark, data_dir), NUMBERS, _PROBABILITIES
    )
    percent = rint(col("probability") * 100).cast("int")
    return estimates_df.select(
        "column_name", percent.alias("pct"), "value_count", "estimate"
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of raw ages."""
    return distributions.histogram(records(spark, data_dir), "age")


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of raw ages, scaled to overlay their histogram."""
    return distributions.density(records(spark, data_dir), "age")


def salary_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose salary is outside the IQR bounds, for manual review."""
    low, high = quantiles.summarize(records(spark, data_dir), [SALARY])[SALARY].fences()
    is_outlier = (col(SALARY) < low) | (col(SALARY) > high)
    candidates_df = read_table(spark, data_dir, "employee_records", is_outlier)
    outliers_df = outlier_rows(candidates_df, SALARY, (low, high))
    return outliers_df.select("row_id", "employee_id", SALARY, "side", "fence")
