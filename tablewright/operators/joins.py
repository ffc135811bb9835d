"""Left joins to a lookup table that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.storage import collect_if_small

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 2048


def join_small(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join a lookup table, broadcasting it if small and otherwise using :func:`join_large`."""
    local_lookup = collect_if_small(lookup)
    if local_lookup is None:
        return join_large(facts, lookup, key, spread_by)
    return facts.join(broadcast(local_lookup), key, "left")


def join_large(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join a lookup table of any size, salting hot keys to avoid skew.

    Rows with a hot key are salted by the hash of ``spread_by``, a column that varies among them,
    and the lookup row is replicated for each salt. Without hot keys this is a plain join.
    """
    salt_counts = _find_hot_keys(facts, key)
    if not salt_counts:
        return facts.join(lookup, key, "left")
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<long>"), lit(list(salt_counts.values()))
    )
    key_hash = xxhash64(named(key))
    # Spark map lookups are linear scans while set lookups are hashed, so check membership first.
    num_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(named(spread_by)), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def _find_hot_keys(facts: DataFrame, key: str) -> dict[int, int]:
    """Map each hot key's hash to its salt count. Hashing allows null to be a hot key too."""
    hashes = facts.select(xxhash64(named(key)).alias("hash"))
    top_keys = hashes.agg(expr(f"approx_top_k(hash, {MAX_HOT_KEYS})")).first()[0]
    return {
        key_hash: min(row_count // HOT_KEY_ROWS + 1, MAX_SALTS)
        for key_hash, row_count in top_keys
        if row_count > HOT_KEY_ROWS
    }
