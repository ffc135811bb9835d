"""Jobs that clean the employee export and profile the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tablewright.functions.numeric import double
from tablewright.functions.text import normalize_text
from tablewright.operators import distributions, outliers, profiling
from tablewright.operators.quantiles import approx_filled_summary, summarize
from tablewright.operators.rows import round_floats, union_all
from tablewright.plans.employees import (
    CLEAN_SALARY,
    CLEANING,
    GAPPY_NUMBERS,
    LEFT,
    NUMBERS,
    SALARY,
    SCALED_NUMBERS,
    SCALED_SALARY,
    load_distinct_records,
    records,
)
from tablewright.preparation.recipe import Preparation, Recipe
from tablewright.preparation.steps import IqrCapperModel, ImputerModel
from tablewright.session import run_in_parallel
from tablewright.sources.tables import EMPLOYEE_FIELDS


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, normalize cities, impute missing values and cap salary outliers."""
    deduped_df = load_distinct_records(spark, data_dir)
    return CLEANING.fit(deduped_df).clean(deduped_df)


def city_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, mean salary and attrition count per city, after cleaning."""
    cleaned_df, _ = _fit_and_clean(
        spark, data_dir, CLEAN_SALARY, "city", SALARY, "attrition"
    )
    # Pre-aggregate by raw city so normalization runs once per distinct value rather than per row.
    by_raw_city_df = cleaned_df.groupBy("city").agg(
        count("*").alias("rows"),
        F.sum(SALARY).alias("pay"),
        count_if(col("attrition") == LEFT).alias("leavers"),
    )
    return by_raw_city_df.groupBy(normalize_text(col("city")).alias("city")).agg(
        F.sum("rows").alias("record_count"),
        (F.sum("pay") / F.sum("rows")).alias("mean_salary"),
        F.sum("leavers").alias("leavers"),
    )


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per imputed column and in total, before and after imputation."""
    deduped_df = load_distinct_records(spark, data_dir, *EMPLOYEE_FIELDS)
    return profiling.missing_audit(
        deduped_df, CLEANING.fit(deduped_df).fills.expressions()
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences and outlier counts for each imputed numeric column, before capping."""
    deduped_df = load_distinct_records(spark, data_dir, *GAPPY_NUMBERS)
    preparation = Recipe(median_filled=GAPPY_NUMBERS).fit(deduped_df)
    return outliers.fence_report(
        preparation.fills.transform(deduped_df), preparation.after_filling
    )


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary box-plot statistics for the "raw" and "capped" stages."""

    def compute_raw_stats() -> DataFrame:
        raw_df = records(spark, data_dir)
        return outliers.box_stats(raw_df, SALARY, summarize(raw_df, [SALARY])[SALARY])

    def compute_capped_stats() -> DataFrame:
        cleaned_df, preparation = _fit_and_clean(spark, data_dir, CLEAN_SALARY, SALARY)
        return outliers.box_stats(cleaned_df, SALARY, preparation.after_capping[SALARY])

    stats_by_stage = dict(
        zip(
            ("raw", "capped"),
            run_in_parallel(spark, compute_raw_stats, compute_capped_stats),
        )
    )
    return union_all(
        [
            df.select(lit(stage).alias("stage"), "*")
            for stage, df in stats_by_stage.items()
        ]
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the cleaned numeric columns, before scaling."""
    cleaned_df, preparation = _fit_and_clean(spark, data_dir, SCALED_NUMBERS, *NUMBERS)
    return profiling.describe(cleaned_df, preparation.after_capping)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations between the cleaned numeric columns, to two decimals."""
    cleaned_df, _ = _fit_and_clean(spark, data_dir, SCALED_NUMBERS, *NUMBERS)
    return round_floats(profiling.correlation_matrix(cleaned_df, NUMBERS), 2)


def scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned numeric column's min, max and mean pre- and post-scaling, to two decimals."""
    cleaned_df, preparation = _fit_and_clean(spark, data_dir, SCALED_NUMBERS, *NUMBERS)
    return round_floats(
        profiling.scale_audit(cleaned_df, preparation.ranges.expressions()), 2
    )


def scaled_salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 15-bin histogram of cleaned and scaled salaries."""
    return distributions.histogram(_load_scaled_salaries(spark, data_dir), SALARY)


def approx_salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of cleaned and scaled salaries, accurately enough for plotting."""
    return distributions.density(
        _load_scaled_salaries(spark, data_dir), SALARY, exact=False
    )


def approx_salary_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and cap salaries using an approximate median and quartiles, also added as columns."""
    deduped_df = load_distinct_records(spark, data_dir, "row_id", "employee_id", SALARY)
    summary = approx_filled_summary(deduped_df, SALARY)
    imputed_df = ImputerModel({SALARY: summary.median}).transform(deduped_df)
    stats_used = {
        "median_used": summary.median,
        "q1_used": summary.q1,
        "q3_used": summary.q3,
    }
    capped_df = IqrCapperModel({SALARY: summary.fences()}).transform(imputed_df)
    return capped_df.withColumns(
        {name: double(value) for name, value in stats_used.items()}
    )


def _fit_and_clean(
    spark: SparkSession, data_dir: str, recipe: Recipe, *columns: str
) -> tuple[DataFrame, Preparation]:
    """Return the cleaned ``columns`` of the deduplicated records and the fitted ``Preparation``."""
    deduped_df = load_distinct_records(spark, data_dir, *columns)
    preparation = recipe.fit(deduped_df)
    return preparation.clean(deduped_df), preparation


def _load_scaled_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped_df = load_distinct_records(spark, data_dir, SALARY)
    return SCALED_SALARY.fit(deduped_df).transform(deduped_df)
