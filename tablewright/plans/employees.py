"""Employee column groups, preprocessing recipes and table loaders shared by the jobs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.operators.duplicates import drop_duplicates, first_per_key
from tablewright.operators.joins import join_small
from tablewright.preparation.recipe import Preparation, Recipe
from tablewright.sources.csv_lines import parse_lines
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import EMPLOYEE, read_table
from tablewright.storage import materialize

GAPPY_NUMBERS = ("age", "years_experience", "monthly_salary")
NUMBERS = (*GAPPY_NUMBERS, "performance_score")
CATEGORIES = ("gender", "department", "city", "attrition")
SALARY = "monthly_salary"
LEFT, STAYED = "Yes", "No"

CLEAN_SALARY = Recipe(median_filled=(SALARY,), capped=(SALARY,))
SCALED_SALARY = replace(CLEAN_SALARY, scaled=(SALARY,))
SCALED_NUMBERS = replace(CLEAN_SALARY, median_filled=GAPPY_NUMBERS, scaled=NUMBERS)

CLEANING = Recipe(
    normalized=("city",),
    median_filled=GAPPY_NUMBERS,
    mode_filled=("department",),
    capped=(SALARY,),
)
SCALED = replace(
    CLEANING,
    label_encoded=("gender", "attrition"),
    one_hot={"department": "Dept", "city": "City"},
    scaled=NUMBERS,
)
MODEL_READY = replace(SCALED, drop_first=True, scaled=())
ATTRITION_INPUTS = replace(MODEL_READY, scaled=NUMBERS)
SALARY_INPUTS = replace(
    MODEL_READY, scaled=("age", "years_experience", "performance_score")
)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export, including duplicates."""
    return read_table(spark, data_dir, "employee_records")


def load_distinct_records(
    spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Deduplicate the export and materialize it for reuse, selecting only ``columns`` if given.

    ``where`` filters the records. Spark pushes predicates on record fields below the shuffle.
    """
    deduped_df = drop_duplicates(records(spark, data_dir), "row_id")
    if where is not None:
        deduped_df = deduped_df.filter(where)
    return materialize(deduped_df.select(*columns) if columns else deduped_df)


def load_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record in the export for each employee."""
    return first_per_key(records(spark, data_dir), ["employee_id"], ["row_id"]).drop(
        "row_id"
    )


def load_records_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export joined with each department's ``salary_offset``, where available."""
    offsets_df = read_table(spark, data_dir, "department_offsets")
    return join_small(
        records(spark, data_dir), offsets_df, "department", spread_by="row_id"
    )


def load_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export lines, each with its typed fields or its parse error."""
    return parse_lines(read_table(spark, data_dir, "employee_csv_lines"), EMPLOYEE)


def load_labelled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per employee with a known outcome, materialized for reuse."""
    return materialize(read_table(spark, data_dir, "employee_outcomes").distinct())


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct ``(employee_id, attrition)`` pairs. Rows sharing an id are exact duplicates."""
    labelled_df = read_table(spark, data_dir, "employee_outcomes")
    return labelled_df.select("employee_id", "attrition").distinct()


def load_scorable_employees(
    spark: SparkSession, data_dir: str, preparation: Preparation, output: OutputFolder
) -> DataFrame:
    """Load deduplicated current employees, quarantining rows that cannot be label-encoded."""
    current_df = read_table(spark, data_dir, "current_employees")
    valid_df, quarantined_df = preparation.labels.without(
        "attrition"
    ).split_off_unknown(current_df)
    output.write_table("quarantine", quarantined_df.distinct())
    return valid_df.distinct()
