"""The output folder for a batch job's tables, CSV files and reports."""

import hashlib
import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    lit,
    regexp_extract,
    to_json,
    when,
)

from tablewright.session import run_in_parallel
from tablewright.sources.csv_files import write_csv
from tablewright.storage import (
    list_completed_folders,
    create_local_table,
    create_overwrite_writer,
    get_shared_path,
    write_as_one_file,
)


@dataclass(frozen=True)
class JsonCollection:
    """A JSON array or object of any size, backed by a DataFrame with one row per entry.

    The columns are ``(place, value)`` or ``(place, key, value)``; ``place`` is a zero-based index.
    """

    entries: DataFrame

    @property
    def brackets(self) -> str:
        return "[]" if len(self.entries.columns) == 2 else "{}"

    def lines(self) -> DataFrame:
        if self.brackets == "[]":
            df = self.entries.toDF("place", "value")
            entry = array("value")
        else:
            df = self.entries.toDF("place", "key", "value")
            entry = create_map("key", "value")
        entry_json = regexp_extract(to_json(entry), r"(?s)\A.(.*).\z", 1)
        prefix = when(col("place") == 0, "    ").otherwise("  , ")
        return df.select("place", concat(prefix, entry_json))


@dataclass(frozen=True)
class OutputFolder:
    """Stores each job output in a named subfolder, leaving other contents untouched.

    Writing an output overwrites any data a previous or interrupted run left under the same name.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, data_dir: str, output_dir: str | None
    ) -> Self:
        """Use ``output_dir`` if given, else a deterministic shared path for this job and input."""
        path_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
        return cls(
            spark, output_dir or get_shared_path(spark, "outputs", job, path_hash)
        )

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def subfolder(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def holds(self, name: str) -> bool:
        """Return whether the named output has been fully written."""
        return bool(list_completed_folders(self.spark, self.path(name)))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it."""
        create_overwrite_writer(df).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several Parquet tables in parallel and return DataFrames that read them."""
        writes = (partial(self.write_table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *writes), strict=True))

    def write_csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(name), mode="overwrite")

    def write_json(self, name: str, document: dict[str, Any]) -> None:
        """Write a nested JSON document as the only data file in its subfolder.

        :class:`JsonCollection` entries are written directly from their DataFrame, one per line.
        """
        collections = {
            key: value
            for key, value in document.items()
            if isinstance(value, JsonCollection)
        }
        literals = {
            key: value for key, value in document.items() if key not in collections
        }
        text = _to_json(literals).removesuffix("}").rstrip()
        separator = "," if literals else ""
        static_rows, entry_dfs = [], []
        for part, (key, collection) in enumerate(collections.items()):
            static_rows.append(
                (
                    part,
                    -1,
                    f"{text}{separator}\n  {_to_json(key)}: {collection.brackets[0]}",
                )
            )
            entry_dfs.append(collection.lines().select(lit(part), "*"))
            text = f"  {collection.brackets[1]}"
            separator = ","
        static_rows.append((len(collections), -1, text + "\n}"))
        lines = create_local_table(
            self.spark, static_rows, "part int, place long, value string"
        )
        if entry_dfs:
            sorted_df = reduce(lambda a, b: a.union(b), entry_dfs, lines).orderBy(
                "part", "place"
            )
            write_as_one_file(sorted_df.select("value"), self.path(name))
        else:
            create_overwrite_writer(lines.coalesce(1).select("value")).text(
                self.path(name)
            )

    def read_figures(self, name: str, keys: Sequence[str]) -> dict[str, Any]:
        """Read top-level scalars from a :meth:`write_json` document without parsing the rest.

        Each scalar is on its own line before the collections; reading stops once all are found.
        """
        key_filters = (col("value").startswith(f"  {_to_json(key)}: ") for key in keys)
        lines = self.spark.read.text(self.path(name)).filter(
            reduce(lambda a, b: a | b, key_filters)
        )
        members = ",".join(
            line.value.removesuffix(",") for line in lines.take(len(keys))
        )
        parsed = json.loads(f"{{{members}}}")
        return {key: parsed[key] for key in keys}

    def read_json(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.read.text(self.path(name), wholetext=True).first().value
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def _to_json(value: Any) -> str:
    return json.dumps(value, indent=2, ensure_ascii=False)
