import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.llm import tables
from tests.llm.corpus import generate_text, create_texts_table
from tests.support import assert_rows

TEXTS = [generate_text(n, 50) for n in range(40)]


@pytest.fixture
def read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 100)

    def write_and_read(texts, files):
        create_texts_table(spark, texts).repartition(files).write.parquet(
            str(tmp_path / "texts.parquet")
        )
        return tables.read_table(spark, str(tmp_path), "texts")

    return write_and_read


def has_shuffle(df, capsys) -> bool:
    df.explain()
    return "Exchange" in capsys.readouterr().out


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, read_back):
    df = read_back(TEXTS, files=1)
    assert_rows(df, list(enumerate(TEXTS)))
    n_partitions = df.select(spark_partition_id()).distinct().count()
    assert n_partitions == min(spark.sparkContext.defaultParallelism, len(TEXTS))


def test_multiple_files_are_read_without_shuffle(read_back, capsys):
    assert not has_shuffle(read_back(TEXTS, files=2), capsys)


def test_large_file_is_read_without_shuffle(read_back, capsys, monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1000)
    assert not has_shuffle(read_back(TEXTS, files=1), capsys)


def test_empty_file_returns_empty_table(read_back):
    assert read_back([], files=1).collect() == []
