"""Round-trip CSV I/O that preserves whitespace, quotes, line breaks and numeric precision."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.rows import rename_by_position

CELLS_PER_FILE = 2_000_000
"""Limits file size: multiline CSV is not splittable, so a single task reads each file."""

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers. Nulls and empty strings become empty fields.

    Rows per file are capped, so a larger table produces more files rather than larger ones.
    """
    rows_per_file = max(CELLS_PER_FILE // len(df.columns), 1)
    with _case_sensitive_if_needed(df) as output_df:
        writer = output_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.csv(path, mode=mode, emptyValue="", lineSep="\n", **_DIALECT)


@contextmanager
def _case_sensitive_if_needed(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df``, in a case-sensitive session if any column names differ only by case.

    One-hot encoding can produce such names. A separate session is used because other jobs may be
    running in the caller's.
    """
    if len({name.lower() for name in df.columns}) == len(df.columns):
        yield df
        return
    view = f"csv_{uuid.uuid4().hex}"
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    rename_by_position(df).createGlobalTempView(view)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        yield session.table(f"{database}.{view}").toDF(*df.columns)
    finally:
        session.catalog.dropGlobalTempView(view)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read trusted CSV files, matching columns to ``schema`` by position.

    Empty fields are read as null, and malformed records raise an error. For exports that may
    contain malformed lines, see :mod:`tablewright.sources.csv_lines`.
    """
    return spark.read.csv(
        path, schema, multiLine=True, lineSep=line_sep, mode="FAILFAST", **_DIALECT
    )
