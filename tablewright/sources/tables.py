"""Schemas for the personnel tables, with batch and streaming readers.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewright.operators.rows import nans_to_nulls

FILES_PER_BATCH = "spark.tablewright.stream.filesPerBatch"
"""Session config key for the maximum number of files per micro-batch."""

EMPLOYEE = StructType(
    [
        StructField("employee_id", LongType(), nullable=False),
        StructField("age", DoubleType()),
        StructField("gender", StringType(), nullable=False),
        StructField("department", StringType()),
        StructField("city", StringType(), nullable=False),
        StructField("years_experience", DoubleType()),
        StructField("monthly_salary", DoubleType()),
        StructField("performance_score", LongType(), nullable=False),
        StructField("attrition", StringType(), nullable=False),
    ]
)
EMPLOYEE_FIELDS = tuple(EMPLOYEE.names)


def _build_fields(**types: type[DataType]) -> list[StructField]:
    return [StructField(name, data_type()) for name, data_type in types.items()]


_TABLE_FIELDS = {
    "employee_records": _build_fields(row_id=LongType) + EMPLOYEE.fields,
    "employee_outcomes": EMPLOYEE.fields,
    "current_employees": [field for field in EMPLOYEE if field.name != "attrition"],
    "employee_feed": (
        _build_fields(
            message_id=LongType,
            changed_at=TimestampNTZType,
            received_at=TimestampNTZType,
        )
        + EMPLOYEE.fields
    ),
    "employee_csv_lines": _build_fields(
        line_id=LongType, file_name=StringType, line_no=LongType, line_text=StringType
    ),
    "attrition_scores": _build_fields(
        score_id=LongType,
        model_name=StringType,
        employee_id=LongType,
        scored_at=TimestampNTZType,
        actual=IntegerType,
        score=DoubleType,
    ),
    "salary_estimates": _build_fields(
        estimate_id=LongType,
        model_name=StringType,
        employee_id=LongType,
        scored_at=TimestampNTZType,
        actual=DoubleType,
        predicted=DoubleType,
    ),
    "row_requests": _build_fields(request_id=LongType, row_id=LongType),
    "department_offsets": _build_fields(
        department=StringType, salary_offset=DoubleType
    ),
    "model_catalog": _build_fields(model_name=StringType, model_order=IntegerType),
}
SCHEMAS = {name: StructType(fields) for name, fields in _TABLE_FIELDS.items()}


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null.

    The conversion blocks predicate pushdown for later filters on double columns. ``where`` is
    applied first and can be pushed down, but treats NaN as greater than any other number.
    """
    raw_df = spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )
    return nans_to_nulls(raw_df if where is None else raw_df.filter(where))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, converting NaN to null."""
    # A file stream needs a folder or a glob pattern; this pattern also matches a single file.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    files_per_batch = spark.conf.get(FILES_PER_BATCH, "1000")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nans_to_nulls(reader.parquet(pattern))
