"""Run streaming queries over all available input, with checkpoints so later runs can resume."""

import posixpath
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tablewright.session import session_settings
from tablewright.sources.outputs import OutputFolder
from tablewright.storage import cached, create_scratch_folder
from tablewright.streaming.tables import AppendTable, UpsertTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamFolder:
    """The working directory for a stream's checkpoint, output tables and fitted artifacts."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, work_dir: str | None) -> Self:
        """Use ``work_dir`` to start or resume a stream, defaulting to a new scratch folder."""
        return cls(spark, work_dir or create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def fit_once(
        self, last_output: str, fit: Callable[[OutputFolder], None]
    ) -> OutputFolder:
        """Return the artifact folder, running ``fit`` first unless ``last_output`` is complete."""
        artifacts = OutputFolder(self.spark, self.root)
        if not artifacts.holds(last_output):
            fit(artifacts)
        return artifacts

    def append_to_table(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream to a Parquet table exactly once, and return the whole table."""
        self._run(stream.writeStream.format("parquet").option("path", self.path(name)))
        return self.spark.read.schema(stream.schema).parquet(self.path(name))

    def append_to_tables(
        self, stream: DataFrame, **transforms: Callable[[DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        """Cache each batch, append each transform's output to its table, and return the tables."""
        tables = {
            name: AppendTable(self.spark, self.path(name), transform(stream).schema)
            for name, transform in transforms.items()
        }

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for name, transform in transforms.items():
                    tables[name].append(transform(batch_df), batch_id)

        self.for_each_batch(stream, append_batch)
        return {name: table.read() for name, table in tables.items()}

    def keep_up_to_date(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the updated groups of a streaming aggregation, and return the whole table."""

        def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
            return df.withColumn("as_of_batch", lit(batch_id).cast("long"))

        schema = with_batch_id(aggregates, 0).schema
        table = UpsertTable(
            self.spark, self.path(name), schema, keys, version=["as_of_batch"]
        )
        self.for_each_batch(
            aggregates,
            lambda batch_df, batch_id: table.upsert(
                with_batch_id(batch_df, batch_id), batch_id
            ),
            mode="update",
        )
        return table.read().drop("as_of_batch")

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay the last one."""
        self._run(stream.writeStream.outputMode(mode).foreachBatch(handler))

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self.path("checkpoint"))
        # State is unbounded without a watermark, so default to RocksDB to keep it off-heap.
        with _START_LOCK:
            settings = (
                {} if self.spark.conf.get(_STATE_STORE, None) else _ROCKSDB_SETTINGS
            )
            with session_settings(self.spark, settings):
                query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
