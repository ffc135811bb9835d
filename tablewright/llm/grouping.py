"""Salted joins that attach group-level values to rows when keys are heavily skewed.

A window or a plain join would send a whole group to one task. Instead, rows are salted and each
group's row is replicated only for the salts its rows use, so small groups add no overhead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.llm.expressions import unique_column_name
from tablewright.storage import collect_if_small


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: Column, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. ``spread_by`` sets the salt and should vary in a group."""
    salt = _salt(rows, spread_by)
    groups = rows.groupBy(named(key).alias("key")).agg(
        collect_set(salt).alias("salts"),
        struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
            "values"
        ),
    )
    return _salted_join(rows, named(key), salt, groups)


def look_up(
    rows: DataFrame, key: Column, table: DataFrame, spread_by: Column
) -> DataFrame:
    """Left join ``rows`` to ``table``, matching ``key`` against the table's first column.

    ``table`` may be any size but must have unique keys. The join is null-safe.
    """
    salt = _salt(rows, spread_by)
    salts_by_key = rows.groupBy(key.alias("wanted")).agg(
        collect_set(salt).alias("salts")
    )
    groups = _to_key_value(table).join(
        salts_by_key, col("key").eqNullSafe(col("wanted"))
    )
    return _salted_join(rows, key, salt, groups)


def look_up_small(
    rows: DataFrame, key: Column, table: DataFrame, spread_by: Column
) -> DataFrame:
    """Like :func:`look_up`, but use a broadcast join if ``table`` is measured to be small."""
    small_table = collect_if_small(table)
    if small_table is None:
        return look_up(rows, key, table, spread_by)
    match_col = unique_column_name(rows, "found")
    entries = _to_key_value(small_table).select(
        struct("key", "values").alias(match_col)
    )
    joined = rows.join(
        broadcast(entries), key.eqNullSafe(col(match_col)["key"]), "left"
    )
    return _unpack_values(joined, match_col)


def _salt(rows: DataFrame, spread_by: Column) -> Column:
    return pmod(xxhash64(spread_by), lit(shuffle_partitions(rows.sparkSession))).cast(
        "int"
    )


def _to_key_value(table: DataFrame) -> DataFrame:
    key, *values = map(named, table.columns)
    return table.select(key.alias("key"), struct(*values).alias("values"))


def _salted_join(
    rows: DataFrame, key: Column, salt: Column, groups: DataFrame
) -> DataFrame:
    match_col = unique_column_name(rows, "found")
    replicated = groups.withColumn("salt", explode("salts"))
    entries = replicated.select(struct("key", "salt", "values").alias(match_col))
    join_condition = key.eqNullSafe(col(match_col)["key"]) & (
        salt == col(match_col)["salt"]
    )
    return _unpack_values(rows.join(entries, join_condition, "left"), match_col)


def _unpack_values(joined: DataFrame, match_col: str) -> DataFrame:
    names = joined.schema[match_col].dataType["values"].dataType.names
    return joined.withColumns(
        {name: col(match_col)["values"][name] for name in names}
    ).drop(match_col)
