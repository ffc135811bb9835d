import random
import struct
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tablewright.__main__ import main
from tablewright.plans import exports, preparing
from tablewright.plans.exports_sql import CSV_REJECTED_LINES
from tablewright.session import session_settings
from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.csv_lines import read_lines
from tablewright.storage import create_local_table
from tests.datasets import CSV_LINES
from tests.support import assert_matches_sql, read_csv_folder

SCHEMA = "first string, key long, number double, last string"
EDGE_CASE_FRAGMENTS = [
    *" \t\r\n,\"'\\#\0\N{BYTE ORDER MARK}\xa0 a霧😀",
    "\r\n",
    '""',
    "null",
    "NaN",
]


def test_round_trip_preserves_arbitrary_strings_and_double_precision(spark, tmp_path):
    # The strings are synthetic test data and are intentionally garbled.
    rng = random.Random(0)

    def generate_random_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))) or None

    numbers = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(4000))
    rows = [
        (generate_random_text(), key, n, generate_random_text())
        for key, n in enumerate(numbers)
        if n == n
    ]
    rows += [("first", -1, None, "x" * 100_000), (None, None, None, None)]
    write_csv(create_local_table(spark, rows, SCHEMA), str(tmp_path / "out"))
    actual = read_csv(
        spark, str(tmp_path / "out"), StructType.fromDDL(SCHEMA)
    ).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == set(rows)
    _, python_csv_rows = read_csv_folder(tmp_path / "out")
    assert sorted(row[0] for row in python_csv_rows) == sorted(
        row[0] or "" for row in rows
    )


def test_single_partition_output_can_be_read_in_parallel(spark, tmp_path):
    n_rows, output_dir = 50_000, str(tmp_path / "out")
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", *(f"0 AS c{n}" for n in range(99))
    )
    write_csv(df, output_dir)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        result_df = read_csv(spark, output_dir, df.schema).selectExpr(
            "id", "spark_partition_id()"
        )
        ids, partition_ids = zip(*result_df.collect())
    assert sorted(ids) == list(range(n_rows))
    assert max(Counter(partition_ids).values()) < n_rows / 2


@pytest.mark.parametrize("job", [exports.load_employee_csv, preparing.prepare_from_csv])
def test_invalid_lines_are_quarantined_with_location_and_text(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""
        SELECT rejected.*, line_text
        FROM ({CSV_REJECTED_LINES}) AS rejected JOIN employee_csv_lines USING (line_id)
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "quarantine")), awkward_dir, expected_sql
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{n}" if n % 7 else "" for n in range(1, 900)],
        "b.csv": ["b1", "b2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted(read_lines(spark, str(tmp_path)).collect())
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [row.line_id for row in actual] == list(range(1, len(expected) + 1))
    assert [
        (row.file_name[-5:], row.line_no, row.line_text) for row in actual
    ] == expected


def test_cli_imports_and_prepares_csv_files(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(CSV_LINES), encoding="utf-8")
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "output"
    main(["import_csv_files", str(tmp_path / "export.csv"), "--output", data_dir])
    main(["prepare_scaled", data_dir, "--output", str(output_dir)])
    header, rows = read_csv_folder(output_dir / "prepared")
    assert "City_Two  Words" in header
    assert len(rows) == spark.read.parquet(str(output_dir / "result")).count() == 4
