"""Test helpers for comparing Spark results with DuckDB results and Python values."""

import csv
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from tablewright.sources.tables import SCHEMAS
from tablewright.storage import create_local_table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in an order independent of the engine and of floating-point rounding error."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = to_sorted_rows(actual)
    assert len(actual_rows) == len(expected)
    for actual_row, expected_row in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    actual_table = actual.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual_table.column_names == expected.column_names
    assert list(map(_normalize_type, actual_table.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows(actual_table, to_sorted_rows(expected))


def create_value_table(spark, values, data_type: str) -> DataFrame:
    """Create a DataFrame with a ``value`` column and each value's index as its ``key``."""
    return create_local_table(spark, enumerate(values), f"key long, value {data_type}")


def with_read_counter(df: DataFrame, rows_read) -> DataFrame:
    """Wrap ``df`` to increment the ``rows_read`` accumulator each time a row is read."""

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.where(udf(count_row, "boolean").asNondeterministic()())


def collect_in_key_order(df: DataFrame, column) -> list:
    return [value for _, value in sorted(df.select("key", column).collect())]


def to_pandas_by_employee_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().sort_by("employee_id").to_pandas()


def create_examples_table(
    spark, features: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    labels = np.zeros(len(features)) if labels is None else labels.astype(float)
    rows = zip(range(len(features)), features.tolist(), labels)
    return create_local_table(
        spark, rows, "id long, features array<double>, label double"
    )


def compute_pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels != 1]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def read_report(directory: Path) -> dict:
    (part_file,) = directory.glob("part-*")
    return json.loads(part_file.read_text(encoding="utf-8"))


def read_csv_folder(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Read all part files with Python's ``csv`` module and return the shared header and the rows."""
    headers, rows = set(), []
    for part_file in directory.glob("part-*.csv"):
        with part_file.open(encoding="utf-8", newline="") as f:
            header, *data_rows = csv.reader(f)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


def _normalize_type(data_type: pa.DataType):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
