import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tablewright.llm import jobs
from tablewright.llm.grouping import look_up, look_up_small, with_group_aggregates
from tablewright.storage import create_local_table
from tests.support import assert_rows


def test_skewed_group_is_distributed_across_partitions(spark, like_a_cluster):
    df = spark.range(4000).withColumn("group", when(col("id") < 100, col("id")))
    result = with_group_aggregates(df, "group", col("id"), members=count("*"))
    skewed_group = result.withColumn("partition", spark_partition_id()).filter(
        "members = 3900"
    )
    partition_sizes = [
        size for _, size in skewed_group.groupBy("partition").count().collect()
    ]
    assert sum(partition_sizes) == 3900 and max(partition_sizes) < 3900 / 2


@pytest.mark.parametrize("attach", [look_up, look_up_small])
def test_lookup_is_null_safe_and_returns_null_for_unmatched_keys(spark, attach):
    df = create_local_table(
        spark, [(1, "a"), (2, None), (3, "b"), (3, "b")], "found int, salt string"
    )
    lookup_df = create_local_table(
        spark, [("a", 10), (None, 20), ("c", 30)], "name string, values int"
    )
    result = attach(df, col("salt"), lookup_df, col("found"))
    assert_rows(result, [(1, "a", 10), (2, None, 20), (3, "b", None), (3, "b", None)])


@pytest.mark.parametrize("job", [jobs.bpe_round_trip, jobs.secret_scan, jobs.main_text])
def test_per_document_jobs_do_not_shuffle(spark, sample_dir, job, capsys):
    job(spark, sample_dir).explain()
    assert "Exchange" not in capsys.readouterr().out
