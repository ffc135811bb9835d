"""Jobs that filter, sample, append and enrich employee records for manual inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablewright.functions.text import is_lower
from tablewright.operators.ordering import append_rows, lookup_rows_by_key
from tablewright.operators.rows import format_cells, sample_rows_by_condition
from tablewright.plans.employees import records, load_records_with_offsets
from tablewright.sources.tables import EMPLOYEE_FIELDS, read_table

SAMPLE_COLUMNS = (
    "employee_id",
    "age",
    "department",
    "city",
    "monthly_salary",
    "attrition",
)


def rows_with_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a missing age or a lowercase city."""
    flagged = records(spark, data_dir).select(
        "row_id",
        "employee_id",
        "city",
        col("age").isNull().alias("age_missing"),
        is_lower(col("city")).alias("city_lowercase"),
    )
    return flagged.filter(col("age_missing") | col("city_lowercase"))


def issue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample report rows: two with a missing age, two with a lowercase city, and the first two."""
    raw = records(spark, data_dir).select("row_id", *SAMPLE_COLUMNS)
    conditions = [col("age").isNull(), is_lower(col("city")), lit(True)]
    return format_cells(
        sample_rows_by_condition(raw, "row_id", conditions).drop("row_id"),
        SAMPLE_COLUMNS,
    )


def format_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the fields of all employee records as display strings."""
    return format_cells(records(spark, data_dir), EMPLOYEE_FIELDS)


def fetch_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up records by key, numbered in request order. Unmatched keys get null fields."""
    requests = read_table(spark, data_dir, "row_requests")
    fetched = lookup_rows_by_key(
        records(spark, data_dir), requests, "row_id", "request_id"
    )
    return fetched.select(
        "request_id", "request_no", "row_id", "is_found", *EMPLOYEE_FIELDS
    )


def append_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all feed rows to the records, assigning the next row IDs in message order."""
    existing = records(spark, data_dir).select(
        "row_id", lit("records").alias("origin"), *EMPLOYEE_FIELDS
    )
    # Duplicate messages differ only in storage position; row_index lets the sort partition them.
    feed = read_table(spark, data_dir, "employee_feed").select(
        "message_id",
        "_metadata.row_index",
        lit("feed").alias("origin"),
        *EMPLOYEE_FIELDS
    )
    return append_rows(existing, feed, "row_id", order_by=["message_id", "row_index"])


def lookup_department_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's salary offset, leaving it null for "missing" or "unknown" departments."""
    status = (
        when(col("department").isNull(), "missing")
        .when(col("salary_offset").isNull(), "unknown")
        .otherwise("matched")
    )
    return load_records_with_offsets(spark, data_dir).select(
        "row_id", "department", "salary_offset", status.alias("lookup_status")
    )
