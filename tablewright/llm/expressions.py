"""Column expressions for words, lines and shingles. Null text is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def lines(text: Column) -> Column:
    return split(null_to_empty(text), "\n")


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def window_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash per sliding window of ``width`` items, in order; empty if too few."""

    def hash_windows(bound: Column) -> Column:
        def hash_window_at(first: Column, start: Column) -> Column:
            return xxhash64(
                first, *(bound[start + offset] for offset in range(1, width))
            )

        num_windows = greatest(size(bound) - width + 1, lit(0))
        return transform(F.slice(bound, 1, num_windows), hash_window_at)

    return let(items, hash_windows)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = "_" + candidate
    return candidate
