"""Apply Python functions to a DataFrame in size-limited Arrow batches."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

import tablewright
from tablewright.functions.columns import named
from tablewright.storage import write_scratch_file

SLICE_BYTES = 2 << 20
BATCH_BYTES = SLICE_BYTES * 7 // 4
"""Spark's Arrow batch size limit: two slices, with headroom for the row that exceeds the limit."""

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext so executors do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(tablewright.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_path = write_scratch_file(
            spark, f"tablewright-{uuid.uuid4().hex}.zip", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_arrow_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on slices of about ``SLICE_BYTES``, or a single row if that is larger.

    Each task holds several off-heap copies of an Arrow batch, so the session's batch size limit is
    set to ``BATCH_BYTES`` if unset. The setting is not restored because the result is lazy.
    """
    spark = df.sparkSession
    ship_package_to_executors(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    added_ddl: str,
    consume: bool = False,
) -> DataFrame:
    """Apply ``func`` to ``input_col`` and add the results as the columns declared in ``added_ddl``.

    If ``consume`` is true, drop the input column to avoid serializing it back from Python.
    """
    added_schema = StructType.fromDDL(added_ddl)
    retained_schema = df.drop(
        *added_schema.names, *([input_col] if consume else [])
    ).schema
    selected_cols = list(dict.fromkeys([*retained_schema.names, input_col]))
    input_index = selected_cols.index(input_col)
    num_retained = len(retained_schema)
    # Use positional names so that the caller's column names cannot collide or require quoting.
    positional_schema = StructType(
        [
            StructField(f"c{i}", f.dataType)
            for i, f in enumerate([*retained_schema, *added_schema])
        ]
    )
    names = positional_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:num_retained], *func(batch[input_index])], names
            )

    input_df = df.select(
        *(named(name).alias(f"c{i}") for i, name in enumerate(selected_cols))
    )
    return map_arrow_slices(input_df, append_columns, positional_schema).toDF(
        *retained_schema.names, *added_schema.names
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def list_array(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _release_memory() -> None:
    """Release unused memory so that workers reused across tasks do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch
