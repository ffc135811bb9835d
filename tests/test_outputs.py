from pyspark.sql.functions import col, concat, lit
from pyspark.sql.readwriter import DataFrameWriter

from tablewright.sources.outputs import JsonCollection, OutputFolder
from tests.support import read_report


def test_json_collections_are_sorted_across_partitions_into_one_document(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.text
    file_counts = []

    def write_and_count_files(writer, path):
        original_write(writer, path)
        file_counts.append(len(spark.read.text(path).inputFiles()))

    monkeypatch.setattr(DataFrameWriter, "text", write_and_count_files)
    output = OutputFolder(spark, str(tmp_path))
    sort_key = col("id") * 7 % 5000
    names_df = spark.range(5000).select(sort_key, concat(lit("é\n"), sort_key))
    output.write_json("report", {"earlier": True})
    output.write_json(
        "report",
        {
            "names": JsonCollection(names_df),
            "none": JsonCollection(names_df.limit(0)),
            "n": 1,
        },
    )

    expected = {"names": [f"é\n{n}" for n in range(5000)], "none": [], "n": 1}
    assert read_report(tmp_path / "report") == output.read_json("report") == expected
    assert output.holds("report")
    assert max(file_counts) > 1


def test_read_figures_returns_only_top_level_fields(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    collection = JsonCollection(spark.range(1).select("id", lit("rows"), lit(9)))
    output.write_json(
        "report", {"inner": {"rows": 8}, "listed": collection, "rows": 3, "last": None}
    )
    fields = output.read_figures("report", ["last", "rows"])
    assert list(fields.items()) == [("last", None), ("rows", 3)]
