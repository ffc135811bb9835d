"""Storage for intermediate results, in the cluster's shared folder or in memory when small."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import quote_identifiers, named

SMALL_TABLE_ROWS = 50_000
SMALL_TABLE_BYTES = 8 << 20
SMALL_ROW_BYTES = 4096

_MARK_WHEN_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SEVERAL_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``spark.checkpoint.dir``, the folder that every executor can reach.

    Only a session on one machine may leave the setting out. It gets the same folder every time,
    so that a rerun replaces the outputs of the run before.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = str(Path(tempfile.gettempdir(), f"spark-shared-{sc.sparkUser()}"))
    return posixpath.join(root, "tablewright", *parts)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a randomly named shared folder that is deleted when the application exits."""
    folder = get_shared_path(spark, "scratch", uuid.uuid4().hex)
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to a new scratch folder and return its fully qualified path."""
    filesystem, path = _resolve_hadoop_path(
        spark, posixpath.join(create_scratch_folder(spark), name)
    )
    stream = filesystem.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return filesystem.makeQualified(path).toString()


_scope: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "scratch_tables", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    The copy survives executor loss, truncates the lineage, and allows column pruning on later
    reads. Its lifetime is tied to the enclosing :func:`scoped` function.
    """
    table_path = posixpath.join(_create_scoped_folder(df.sparkSession), "table")
    df.write.parquet(table_path)
    return df.sparkSession.read.schema(df.schema).parquet(table_path)


def scoped[**P, R](function: Callable[P, R]) -> Callable[P, R]:
    """Delete the scratch tables created by the decorated function when it returns or raises.

    If it returns a DataFrame, the tables backing it are kept and moved to the caller's scope.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        parent_scope = _scope.get()
        scratch_folders = {}
        result = None
        token = _scope.set(scratch_folders)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            drop_unused_scratch_tables(
                *([result] if isinstance(result, DataFrame) else [])
            )
            _scope.reset(token)
            if parent_scope is not None:
                parent_scope.update(scratch_folders)

    return wrapper


def drop_unused_scratch_tables(*live_dfs: DataFrame) -> None:
    """Delete scratch tables in the current scope that are not read by any of ``live_dfs``."""
    scratch_folders = _scope.get()
    if not scratch_folders:
        return
    in_use = {
        part
        for df in live_dfs
        for file in df.inputFiles()
        for part in file.split("/")[:-1]
    }
    for folder in [
        folder for folder in scratch_folders if posixpath.basename(folder) not in in_use
    ]:
        filesystem, path = _resolve_hadoop_path(scratch_folders.pop(folder), folder)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of ``df``, or None if it exceeds the small-table limits."""
    # Null out oversized rows so that the size check itself collects a bounded number of bytes.
    row_fits = octet_length(to_json(F.struct("*"))) <= SMALL_ROW_BYTES
    columns = (when(row_fits, named(name)).alias(name) for name in df.columns)
    head = (
        df.select(row_fits.alias("_fits"), *columns)
        .limit(SMALL_TABLE_ROWS + 1)
        .toArrow()
    )
    all_rows_fit = all(head[0].unique().to_pylist())
    if (
        head.num_rows > SMALL_TABLE_ROWS
        or head.nbytes > SMALL_TABLE_BYTES
        or not all_rows_fit
    ):
        return None
    return df.sparkSession.createDataFrame(head.remove_column(0), df.schema)


def materialize_by_size(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame expected to be small in memory, falling back to a scratch table."""
    local_df = collect_if_small(df)
    return materialize(df) if local_df is None else local_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint only if the measured size is within the small-table limits."""
    local_df = collect_if_small(df)
    return df if local_df is None else broadcast(local_df)


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer in overwrite mode that creates a ``_SUCCESS`` marker on completion."""
    writer = df.write.option(_MARK_WHEN_COMPLETE, True)
    return writer.mode("overwrite")


@dataclass(frozen=True)
class BucketedStore:
    """Parquet folders bucketed by ``keys``, so joins on those keys do not need to shuffle them.

    Spark tracks bucketing only in its catalog, so each folder is temporarily registered as an
    external table. Dropping that table does not delete the files.
    """

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with bucketed data.

        Input just repartitioned by ``keys`` into ``count`` partitions yields one file per bucket.
        """
        filesystem, marker = self._marker(df.sparkSession, folder)
        # Each task writes few buckets; concurrent writers avoid the sort a single writer needs.
        with (
            _isolated_session(df, _SEVERAL_OPEN_FILES) as isolated_df,
            _temporary_table(isolated_df.sparkSession) as name,
        ):
            writer = create_overwrite_writer(isolated_df).bucketBy(
                self.count, *self.keys
            )
            writer.saveAsTable(name, "parquet", path=marker.getParent().toString())
        filesystem.create(marker).close()

    def read(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> DataFrame | None:
        """Read the folder as a bucketed join input, or return None if no bucket marker matches.

        Do not union these DataFrames: Spark 4.1 incorrectly treats the union as bucketed too.
        """
        filesystem, marker = self._marker(spark, folder)
        if not filesystem.exists(marker):
            return None
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(quote_identifiers(self.keys))}) INTO {self.count} BUCKETS"
                " LOCATION :folder",
                args={"folder": marker.getParent().toString()},
            )
            return spark.table(name)

    def _marker(self, spark: SparkSession, folder: str):
        filesystem, path = _resolve_hadoop_path(
            spark, posixpath.join(folder, f"_BUCKETS_{self.count}")
        )
        return filesystem, filesystem.makeQualified(path)


@contextmanager
def _isolated_session(df: DataFrame, settings: dict[str, str]) -> Iterator[DataFrame]:
    """Yield ``df`` in a new session, so ``settings`` do not affect jobs in the caller's session."""
    view = f"rows_{uuid.uuid4().hex}"
    session = df.sparkSession.newSession()
    for key, value in (df.sparkSession.conf.getAll | settings).items():
        # Filesystem options are also session-scoped, though Spark doesn't list them as modifiable.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    df.createGlobalTempView(view)
    try:
        yield session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"tablewright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@scoped
def write_as_one_file(lines: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a single text file containing ``lines``, preserving row order.

    Partitions are written in parallel. Only the streamed concatenation of part files is serial.
    """
    spark = lines.sparkSession
    staging_dir = posixpath.join(_create_scoped_folder(spark), "parts")
    lines.write.text(staging_dir)
    # Have Spark create a placeholder file; write _SUCCESS only after the file has been filled.
    placeholder_df = create_local_table(spark, [[""]], "value string").coalesce(1)
    create_overwrite_writer(placeholder_df).option(_MARK_WHEN_COMPLETE, False).text(
        folder
    )

    source_fs, part_glob = _resolve_hadoop_path(
        spark, posixpath.join(staging_dir, "part-*")
    )
    part_paths = [status.getPath() for status in source_fs.globStatus(part_glob)]
    target_fs, marker = _resolve_hadoop_path(spark, posixpath.join(folder, "_SUCCESS"))
    target_paths = (
        status.getPath() for status in target_fs.listStatus(marker.getParent())
    )
    stream = target_fs.create(
        next(path for path in target_paths if path.getName().startswith("part-"))
    )
    with closing(stream):
        for path in sorted(
            part_paths, key=lambda path: int(path.getName().split("-")[1])
        ):
            with closing(source_fs.open(path)) as part_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    part_stream, stream, 1 << 16
                )
    target_fs.create(marker).close()


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    filesystem, marker_glob = _resolve_hadoop_path(
        spark, posixpath.join(pattern, "_SUCCESS")
    )
    return [
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(marker_glob) or []
    ]


class ManagedFolders:
    """Tracks the folders it creates and only ever deletes those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def make(self, folder: str) -> None:
        filesystem, path = _resolve_hadoop_path(self._spark, folder)
        if not filesystem.exists(path) and filesystem.mkdirs(path):
            self._made.add(folder)

    def remove(self, folder: str) -> None:
        if folder in self._made:
            self._made.remove(folder)
            filesystem, path = _resolve_hadoop_path(self._spark, folder)
            filesystem.delete(path, True)


def _create_scoped_folder(spark: SparkSession) -> str:
    folder = create_scratch_folder(spark)
    if (scratch_folders := _scope.get()) is not None:
        scratch_folders[folder] = spark
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
