"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.columns import named
from tablewright.operators.rows import float_columns


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per distinct key, treating nulls as equal.

    There is no watermark, so duplicates are dropped however late they arrive. Spark's stateful
    deduplication shuffles every row by key, so each Arrow batch is deduplicated locally first to
    reduce skew from hot keys.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    float_keys = [name for name in float_columns(stream) if name in keys]
    normalized_df = stream.withColumns({name: named(name) + 0 for name in float_keys})
    return normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    ).dropDuplicates(keys)
