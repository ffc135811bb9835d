"""Parquet tables for streaming sinks, with idempotent per-batch writes."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.functions.columns import quote_identifiers, named, quote_identifier
from tablewright.operators.duplicates import first_per_key
from tablewright.operators.rows import select_columns
from tablewright.storage import (
    BucketedStore,
    ManagedFolders,
    list_completed_folders,
    create_local_table,
    create_overwrite_writer,
)

BROADCAST_CHANGES = 2_000_000
"""Maximum number of changes for broadcasting key hashes; above this, all rows are merged."""

HASHED_CHANGES = 100_000
"""Maximum changes per bucket for a shuffle hash join; above this, a sort-merge join is used."""

_SEED_BATCH = -1


@dataclass(frozen=True)
class AppendTable:
    """A table with one folder per batch. Replays overwrite it; reads skip incomplete folders."""

    spark: SparkSession
    path: str
    schema: StructType
    buckets: BucketedStore | None = None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows = select_columns(rows, self.schema.names)
        if self.buckets:
            self.buckets.write(rows, self.folder(batch_id))
        else:
            create_overwrite_writer(rows).parquet(self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        folders = list_completed_folders(self.spark, self.folder("*"))
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder, selected_ids)
        )

    def read_buckets(self, batch_ids: Sequence[int]) -> DataFrame | None:
        """Read for a bucketed join. Return None unless given one batch with matching bucketing."""
        if not self.buckets or len(batch_ids) != 1:
            return None
        return self.buckets.read(self.spark, self.folder(batch_ids[0]), self.schema)

    def folder(self, batch_id: int | str) -> str:
        return posixpath.join(self.path, f"batch_id={batch_id}")


class UpsertTable:
    """A table that keeps the row with the highest ``version`` per key, regardless of arrival order.

    Rewriting a large table for every micro-batch would cost more than the stream itself, so each
    batch writes only its changes. Changed keys are merged on read; all other rows of the latest
    snapshot pass through without a shuffle. Every ``snapshot_every`` batches the table is compacted
    into a new snapshot. Superseded folders are deleted, unless an earlier run wrote them.

    For a large table, set ``buckets`` to the number of shuffle partitions. Rows are then stored
    with their shuffle partitioning, so any number of changes can be joined without a broadcast or
    a shuffle of the snapshot. Data from an earlier run with different or no bucketing is read as
    described above.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str],
        snapshot_every: int = 20,
        buckets: int | None = None,
    ):
        bucketed_store = BucketedStore(keys, buckets) if buckets else None
        self._snapshots = AppendTable(
            spark, posixpath.join(path, "snapshots"), schema, bucketed_store
        )
        self._changes = AppendTable(
            spark, posixpath.join(path, "changes"), schema, bucketed_store
        )
        self._keys = keys
        self._version = version
        self._snapshot_every = snapshot_every
        self._own = ManagedFolders(spark)
        self._snapshot = self._snapshots.batch_ids()[-1:]
        self._pending = {
            batch for batch in self._changes.batch_ids() if not self._is_merged(batch)
        }

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` (one per key) as the initial snapshot, unless a snapshot exists."""
        if not self._snapshot:
            self._write(self._snapshots, rows, _SEED_BATCH)
            self._snapshot = [_SEED_BATCH]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        if self._is_merged(batch_id):
            return
        self._write(self._changes, self._latest(rows), batch_id)
        self._pending.add(batch_id)
        if len(self._pending) >= self._snapshot_every:
            self._write(self._snapshots, self.read(), batch_id)
            for table, batches in (self._snapshots, self._snapshot), (
                self._changes,
                self._pending,
            ):
                for batch in batches:
                    self._own.remove(table.folder(batch))
            self._snapshot, self._pending = [batch_id], set()

    def read(self) -> DataFrame:
        snapshot = self._snapshots.read(self._snapshot)
        if not self._pending:
            return snapshot
        changes = self._changes.read(sorted(self._pending))
        if (
            bucketed_snapshot := self._snapshots.read_buckets(self._snapshot)
        ) is not None:
            # Null keys are valid, but a null-safe join cannot use bucketing, so merge them separately.
            has_key = reduce(and_, (named(name).isNotNull() for name in self._keys))
            null_key_rows = self._latest(snapshot.unionByName(changes).filter(~has_key))
            joined = self._updated(
                bucketed_snapshot.filter(has_key), self._newest(changes).filter(has_key)
            )
            return joined.unionByName(null_key_rows)
        if not self._snapshot or changes.count() > BROADCAST_CHANGES:
            return self._latest(snapshot.unionByName(changes))
        # Hash collisions are harmless: deduplication uses the actual key, so colliding rows are kept.
        key_hash = xxhash64(*map(named, self._keys))
        changed_hashes = broadcast(changes.select(key_hash.alias("_changed")))
        is_changed = key_hash == col("_changed")
        merged = self._latest(
            snapshot.join(changed_hashes, is_changed, "left_semi").unionByName(changes)
        )
        return snapshot.join(changed_hashes, is_changed, "left_anti").unionByName(
            merged
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Deduplicate pending changes and add a join hint. A single batch is already deduplicated."""
        single_batch = self._changes.read_buckets(sorted(self._pending))
        latest_changes = self._latest(changes) if single_batch is None else single_batch
        fits_in_memory = changes.count() <= HASHED_CHANGES * self._changes.buckets.count
        return latest_changes.hint("shuffle_hash" if fits_in_memory else "merge")

    def _updated(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the latest row per key. Both inputs must have unique, non-null keys."""
        keys = quote_identifiers(self._keys)
        version = quote_identifiers(self._version)
        old_version, new_version = (
            struct([df[name] for name in version]) for df in (old, new)
        )
        is_newer = old[keys[0]].isNull() | (new_version > old_version)
        merged_columns = [
            when(is_newer, new[quote_identifier(name)])
            .otherwise(old[quote_identifier(name)])
            .alias(name)
            for name in old.columns
        ]
        return old.join(new, [old[key] == new[key] for key in keys], "full").select(
            merged_columns
        )

    def _is_merged(self, batch_id: int) -> bool:
        return batch_id <= max(self._snapshot, default=_SEED_BATCH)

    def _write(self, table: AppendTable, rows: DataFrame, batch_id: int) -> None:
        self._own.make(table.folder(batch_id))
        table.append(rows, batch_id)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(
            rows, self._keys, [desc_nulls_last(name) for name in self._version]
        )
