"""Vocabularies that map the sorted distinct values of a string column to zero-based codes.

Small vocabularies are inlined in the query plan, which avoids a join. Large ones are joined as
lookup tables, so that neither per-row cost nor memory usage grows with cardinality.
Both implementations give the same results.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    get,
    lit,
    nullif,
    struct,
    to_json,
    xxhash64,
)

from tablewright.functions.columns import array_literal
from tablewright.operators.categories import (
    commonest,
    normalized_value_counts,
    with_codes,
)
from tablewright.operators.joins import join_small
from tablewright.sources.outputs import OutputFolder
from tablewright.storage import broadcast_if_small, create_local_table, materialize

LISTED_VALUES = 256
"""The maximum number of values kept in memory, across all columns that are fitted together."""

_SCHEMA = "category string, code long"


@dataclass(frozen=True)
class InMemoryVocabulary:
    listed: Sequence[str]

    @property
    def size(self) -> int:
        return len(self.listed)

    def encode(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the code for ``value``, or null if it is out of vocabulary."""
        position = array_position(array_literal(self.listed, "array<string>"), value)
        return df.withColumn(output_col, nullif(position, lit(0)) - 1)

    def decode(self, df: DataFrame, code: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the value for ``code``, or null if the code is unknown."""
        values = array_literal(self.listed, "array<string>")
        return df.withColumn(output_col, get(values, code.try_cast("int")))

    def code_of(self, value: str) -> int | None:
        return self.listed.index(value) if value in self.listed else None

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_table(spark, zip(self.listed, range(self.size)), _SCHEMA)

    def column_names(self, prefix: str) -> list[str]:
        """Return a ``<prefix>_<value>`` column name for each value, for use in a wide schema."""
        return [f"{prefix}_{value}" for value in self.listed]

    def save(self, folder: OutputFolder, name: str) -> dict[str, Any]:
        """Return JSON data that :func:`load_vocabulary` can restore, given the same folder."""
        return {"values": self.listed}


@dataclass(frozen=True)
class StoredVocabulary:
    codes: DataFrame
    size: int

    def encode(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        return _join_lookup(
            df, value, self.codes.select("category", "code"), output_col
        )

    def decode(self, df: DataFrame, code: Column, output_col: str) -> DataFrame:
        return _join_lookup(
            df, code.try_cast("long"), self.codes.select("code", "category"), output_col
        )

    def code_of(self, value: str) -> int | None:
        return (
            self.codes.filter(F.col("category") == value).agg(F.min("code")).first()[0]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return self.codes

    def column_names(self, prefix: str) -> list[str]:
        values = self.codes.toArrow().sort_by("code")["category"]
        return InMemoryVocabulary(values.to_pylist()).column_names(prefix)

    def save(self, folder: OutputFolder, name: str) -> dict[str, Any]:
        folder.write_table(name, self.codes)
        return {"table": name, "size": self.size}


Vocabulary = InMemoryVocabulary | StoredVocabulary


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], normalized: Collection[str] = ()
) -> tuple[dict[str, Vocabulary], dict[str, str | None]]:
    """Return each column's vocabulary and mode, first normalizing the columns in ``normalized``."""
    if not columns:
        return {}, {}
    counts_df = normalized_value_counts(df, columns, normalized)
    rows = sorted(counts_df.limit(LISTED_VALUES + 1).collect())
    if len(rows) <= LISTED_VALUES:
        col_counts = {
            name: {value: n for col, value, n in rows if col == name}
            for name in columns
        }
        modes = {
            name: max(counts, key=counts.get, default=None)
            for name, counts in col_counts.items()
        }
        return {
            name: InMemoryVocabulary(list(counts))
            for name, counts in col_counts.items()
        }, modes

    codes_df = materialize(with_codes(materialize(counts_df)))
    sizes = dict(codes_df.groupBy("column_name").count().collect())
    tables = {name: codes_df.filter(F.col("column_name") == name) for name in columns}
    vocabularies = {
        name: StoredVocabulary(table.select("category", "code"), sizes.get(name, 0))
        for name, table in tables.items()
    }
    return vocabularies, commonest(codes_df, columns)


def load_vocabulary(serialized: Mapping[str, Any], folder: OutputFolder) -> Vocabulary:
    if "values" in serialized:
        return InMemoryVocabulary(serialized["values"])
    return StoredVocabulary(folder.read_table(serialized["table"]), serialized["size"])


def _join_lookup(
    df: DataFrame, key: Column, mapping_df: DataFrame, output_col: str
) -> DataFrame:
    keyed_df = df.withColumn("_key", key)
    lookup_df = mapping_df.toDF("_key", "_found")
    if df.isStreaming:
        joined_df = keyed_df.join(broadcast_if_small(lookup_df), "_key", "left")
    else:
        hashed_df = keyed_df.withColumn("_row", xxhash64(to_json(struct("*"))))
        joined_df = join_small(hashed_df, lookup_df, "_key", spread_by="_row")
    return joined_df.withColumn(output_col, F.col("_found")).drop(
        "_key", "_found", "_row"
    )
