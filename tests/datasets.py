"""Small edge-case personnel tables. All people, salaries and malformed lines are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.sources.tables import SCHEMAS


def write_part(folder: Path, table: str, rows: Sequence[tuple], part: int = 0) -> None:
    schema = to_arrow_schema(SCHEMAS[table].toNullable())
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as two Parquet files. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        for part in range(2):
            write_part(folder, table, tables.get(table, [])[part::2], part)
    return str(folder)


def add_row_ids(rows: Sequence[tuple], step: int = 3) -> list[tuple]:
    return [(row_number * step, *row) for row_number, row in enumerate(rows, start=1)]


def day(day_of_month: int, hour: int = 12) -> datetime:
    return datetime(2025, 1, day_of_month, hour)


LARGEST_ID = 2**63 - 1

EMPLOYEES = [
    (1, None, "Male", "QA", "o'hara-upon 3rd", 3.0, 41000.125, 3, "No"),
    (2, 35.0, "Female", "qa", "\N{EM SPACE}St. Mary\xa0", nan, 52000.0, 4, "Yes"),
    (3, 20.0, "Female", None, "", 0.0, 1000.0, 1, "Yes"),
    (4, 65.0, "Male", 'Studio "North"', " \t ", 40.0, 950000.5, 5, "No"),
    (5, 41.0, "Undisclosed", "Legal, Risk", "ВЕРЛИНСК", 12.0, None, 2, "No"),
    (6, nan, "Male", "", "霧岬原", None, -1234565.0, 3, "yes"),
    (7, 23.0, "Female", "QA", "st. mary", 1.0, 48000.005, 2, "Yes"),
    (8, 50.0, "Male", "qa", "back`tick", 22.0, 61000.0, 5, "No"),
    (9, 44.0, "Female", "Legal, Risk", "two\nlines", 17.0, 57500.25, 4, "No"),
    (LARGEST_ID, 38.0, "Male", "R&D", "ÉVRELUNE", 9.0, 0.00001234, 3, "No"),
]

NEAR_DUPLICATES = [
    EMPLOYEES[0],
    (1, nan, *EMPLOYEES[0][2:]),
    (2, 35.0, "Female", "qa", "ST. MARY", None, 52000.0, 4, "Yes"),
    (8, 50.0, "Male", "Payroll", "Elsewhere", 22.0, 274500.0, 5, "No"),
    *[EMPLOYEES[6]] * 7,
]

MESSAGES = [
    (10, day(5), day(5), *EMPLOYEES[0]),
    (11, day(2), day(20), 1, 30.0, "Male", "R&D", "late town", 2.0, 1.0, 1, "No"),
    (10, day(5), day(5), *EMPLOYEES[0]),
    (12, day(5, 23), day(6), 1, nan, *EMPLOYEES[0][2:]),
    (14, day(7), day(7), 2, None, None, None, None, None, None, None, None),
    (13, day(7), day(7), *EMPLOYEES[1]),
    (15, day(8, 0), day(8), 77, 21.0, "Male", "New", " new town", 0.0, 9e9, 5, "Yes"),
    (16, day(8, 0), day(9), 77, 21.0, "Male", "New", " new town", -0.0, 9e9, 5, "Yes"),
    (10, day(5), day(5), *EMPLOYEES[0]),
]

HEADER = "id,age,gender,department,city,experience,salary,rating,attrition"
CSV_LINES = [
    HEADER,
    "1,30.0,Male,QA,ashton,5.0,40000.5,3,No",
    "1,30,Male,QA,ashton,5e0,40000.50,+3,No",
    '2,,Female,"Legal, Risk"," two  words\t",,,4,Yes',
    '"3","41",Female,"Studio ""North""","""",1E+1,-7.25,5,"No"',
    f'{LARGEST_ID},22.0,Male,"",Évrelune,0.0,900000,1,Yes',
    "",
    HEADER,
    "4,30.0,Male",
    "4,30.0,Male,QA,Ashton,5.0,1.0,3,No," + "tail; " * 5000,
    '4,30.0,Male,Q"A,Ashton,5.0,1.0,3,No',
    '4,30.0,Male,"QA" ,Ashton,5.0,1.0,3,No',
    '4,30.0,Male,"' + 'never closed ""' * 3000,
    '4,forty,Male,QA,"",5.0,1.0,3,',
    f"{LARGEST_ID + 1},30.0,Male,QA,Ashton,5.0,1.0,3,No",
    '4,30.0,Male,QA,Ashton,5.0,"61,020.75",3,No',
    "4, 30.0,Male,QA,Ashton,NaN,1.0,3,No",
    "4,30.0,Male,QA,Ashton,5d,1.0,3,No",
    "4,30.0,Male,QA,Ashton,5.0,1e999,3,No",
    "4,30.0,Male,QA,Ashton,5.0,1.0,3.0,No",
    "٤,30.0,Male,QA,Ashton,5.0,1.0,3,No",
]

SCORES = [
    *(
        ("steps", 1 + n % 9, day(1 + n % 2), int(n in (2, 5, 6, 7, 11)), n / 12)
        for n in range(12)
    ),
    *(("Steps", 7, day(3), actual, 0.5) for actual in (0, 1, 2, -1, None)),
    *(("leavers", 404, day(4, 23), 1, score) for score in (0.9, 0.9, 7.5)),
    *(("listed twin", 3, day(4), 1, score) for score in (0.6, nan, None)),
    ("signed", 2, day(9), 1, 0.0),
    ("signed", 2, day(9), 0, -0.0),
    ("signed", 4, day(9), 0, -3.0),
    ("unusable", 1, day(9), None, 0.7),
]

ESTIMATES = [
    *(("rough", n, day(1), 1000.0 * n, 900.0 * n + 7) for n in range(1, 10)),
    *(("exact", 404, day(2), 0.1, 0.1) for _ in range(3)),
    *(("flat", 7, day(2), 0.1, predicted) for predicted in (0.1, 5.0, nan, None)),
    ("contrary", 1, day(3), 10.0, 90.0),
    ("contrary", 7, day(3), 20.0, -90.0),
    ("unusable", 1, day(3), nan, 1.0),
]

EDGE_CASE_TABLES = {
    "employee_records": add_row_ids(EMPLOYEES + NEAR_DUPLICATES),
    "employee_outcomes": EMPLOYEES + [EMPLOYEES[6]] * 5,
    "current_employees": [
        (101, 99.0, "Male", "Unseen", "nowhere", nan, 1e7, 9),
        (102, None, "Female", None, " ST. MARY ", 4.0, None, 2),
        (102, None, "Female", None, " ST. MARY ", 4.0, None, 2),
        (103, 30.0, "male", "QA", "", 4.0, 45000.0, 3),
        (103, 30.0, "male", "QA", "", 4.0, 45000.0, 3),
        (104, 20.0, "Undisclosed", "", "", 0.0, -5e6, 1),
    ],
    "employee_feed": MESSAGES,
    "employee_csv_lines": add_row_ids(
        [
            ("a.csv", *line)
            for line in add_row_ids([(text,) for text in CSV_LINES], step=1)
        ]
        + [
            ("only header.csv", 1, HEADER),
            ("A.csv", 1, CSV_LINES[3]),
            ("A.csv", 2, CSV_LINES[1]),
        ]
    ),
    "attrition_scores": add_row_ids(SCORES),
    "salary_estimates": add_row_ids(ESTIMATES),
    "row_requests": [(50, 6), (-2, None), (7, 6), (8, 4), (LARGEST_ID, 3), (9, None)],
    "department_offsets": [
        ("QA", -660.0),
        ("Legal, Risk", 220.0),
        ("", 1.0),
        ("Mail Room", 0.0),
    ],
    "model_catalog": [("listed twin", 9), ("steps", 1), ("rough", 2)],
}

# Covers all-missing columns, constant columns and a single label class.
_SPARSE_ROWS = [
    (employee_id, None, "Male", None, "ashton", nan, None, 3, "No")
    for employee_id in (1, 2, 2)
]
SPARSE_TABLES = {
    "employee_records": add_row_ids(_SPARSE_ROWS),
    "employee_outcomes": _SPARSE_ROWS,
    "current_employees": [(5, 30.0, "Male", "QA", "Ashton", 2.0, 100.0, 5)],
    "employee_feed": [
        (1, day(1), day(1), *_SPARSE_ROWS[0]),
        (2, day(1), day(1), *EMPLOYEES[0]),
    ],
    "employee_csv_lines": [
        (1, "a.csv", 1, HEADER),
        (2, "a.csv", 2, "1,,Male,,ashton,,7.0,3,No"),
    ],
    "attrition_scores": [(1, "unusable", 1, day(1), None, nan)],
    "salary_estimates": [(1, "unusable", 1, day(1), None, nan)],
}
