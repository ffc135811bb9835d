"""Small synthetic corpora and pure Python reference implementations of the text helpers."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.storage import create_local_table
from tests.support import assert_rows, to_sorted_rows

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = "c0 found key line plan removal row salt values wanted a.`b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ko mi nu re sa ti vo ä é".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "No\xa0break\u2028and\x1fNUL\0inside",
    "ΣΊΣΥΦΟΣ İstanbul ǅ e\u0301 👩‍👩‍👧 漢字 ٣",
    "x" * 30_000,
    "again " * 20_000,
    generate_text(0, 120_000),
]
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, f"site{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (-(2**63), "the same row twice", None),
    (-(2**63), "the same row twice", None),
    (2**63 - 1, "the same row twice", ""),
    (None, "a text without an id", "site0"),
]


def documents(spark, rows) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string, source string")


def create_texts_table(spark, texts) -> DataFrame:
    return create_local_table(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        expected = pa.table(connection.sql(sql))
    assert actual.columns == expected.column_names
    assert_rows(actual, to_sorted_rows(expected))
