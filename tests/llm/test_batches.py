import gc

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tablewright.llm import jobs
from tablewright.llm.batches import SLICE_BYTES, map_arrow_slices, with_computed_columns
from tablewright.llm.bpe.columns import encode, resolve_tokenizer_path
from tablewright.llm.bpe.tokenizer import Tokenizer
from tablewright.session import session_settings


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_buffer_size(texts):
        return [pa.array([texts.get_total_buffer_size()] * len(texts))]

    docs = spark.range(300, numPartitions=1).withColumn(
        "text", repeat(lit("x"), 100_000)
    )
    rows = with_computed_columns(
        docs, "text", get_buffer_size, "held long", consume=True
    ).collect()
    assert [row.id for row in rows] == list(range(300))
    assert max(row.held for row in rows) <= 2 * SLICE_BYTES


def test_preserves_user_configured_batch_limit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: "32m"}):
        map_arrow_slices(spark.range(1), iter, "id long")
        assert spark.conf.get(config_key) == "32m"


def test_workers_release_tokenizer_before_unrelated_tasks(spark):
    def count_live_tokenizers(texts):
        gc.collect()
        return [
            pa.array(
                [sum(type(obj) is Tokenizer for obj in gc.get_objects())] * len(texts)
            )
        ]

    docs = spark.range(32, numPartitions=32).withColumn("text", lit("some words"))
    encode(docs, resolve_tokenizer_path(jobs.TOKENIZER)).collect()
    rows = with_computed_columns(
        docs, "text", count_live_tokenizers, "alive long"
    ).collect()
    assert {row.alive for row in rows} == {0}
