"""Jobs that load, validate and write CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.plans.employees import load_first_records, load_parsed_exports, records
from tablewright.sources.csv_files import read_csv
from tablewright.sources.csv_lines import (
    select_valid_rows,
    parse_lines,
    read_lines,
    rejected_lines,
    tally_by_file,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import EMPLOYEE, EMPLOYEE_FIELDS


def import_csv_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files with the nine employee fields into a data directory for the other jobs.

    Valid rows are written to ``employee_records``, and each employee's first valid row to
    ``employee_outcomes``. Returns the loaded and rejected line counts per file.
    """
    output = OutputFolder.for_job(spark, "import_csv_files", csv_path, output_dir)
    lines = output.write_table(
        "employee_csv_lines.parquet", read_lines(spark, csv_path)
    )
    parsed = parse_lines(lines, EMPLOYEE)
    valid = select_valid_rows(parsed, EMPLOYEE).select(
        col("line_id").alias("row_id"), *EMPLOYEE_FIELDS
    )
    output.write_table("employee_records.parquet", valid)
    output.write_table(
        "employee_outcomes.parquet", load_first_records(spark, output.root)
    )
    return tally_by_file(parsed)


def load_employee_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid CSV lines to "employees" as typed rows, and rejected lines to "quarantine"."""
    output = OutputFolder.for_job(spark, "load_employee_csv", data_dir, output_dir)
    parsed = load_parsed_exports(spark, data_dir)
    valid = select_valid_rows(parsed, EMPLOYEE)
    rejected = rejected_lines(parsed)
    return output.write_tables(employees=valid, quarantine=rejected)["employees"]


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that fail validation, with the reason and the invalid column."""
    return rejected_lines(load_parsed_exports(spark, data_dir)).drop("line_text")


def export_employee_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw records as CSV to "employees" and return the rows read back from the files."""
    output = OutputFolder.for_job(spark, "export_employee_csv", data_dir, output_dir)
    output.write_csv("employees", records(spark, data_dir).select(*EMPLOYEE_FIELDS))
    return read_csv(spark, output.path("employees"), EMPLOYEE)
