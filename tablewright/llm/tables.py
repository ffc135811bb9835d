"""Read corpus tables from a data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
ROW_GROUP_BYTES = 128 << 20
"""A Parquet file up to this size is usually one row group, which only one task can read."""
MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS``."""
    return _repartition_small_scan(
        spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))
    )


def _repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table across cores; shuffling text is cheaper than parsing."""
    if len(df.inputFiles()) != 1:
        return df
    (file_size,) = df.select(df.metadataColumn("_metadata")["file_size"]).first() or (
        0,
    )
    num_partitions = min(
        file_size // MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_size <= ROW_GROUP_BYTES
        else df
    )
