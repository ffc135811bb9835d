"""Bottom-k fingerprints: the k smallest hashes of a text's distinct word shingles.

The k smallest hashes of a union are among the k smallest of its parts, so fingerprints can be
merged without the source texts. They are also a uniform sample of that union, which gives estimates
of Jaccard similarity (with a standard error of at most ``0.5 / sqrt(k)``) and containment.
All estimates are exact when the texts have fewer than k distinct shingles combined.

A fingerprint is an ascending ``array<long>``. Only compare or merge those with the same ``k``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.llm.expressions import let, window_hashes, words
from tablewright.llm.grouping import shuffle_partitions

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def fingerprint(
    text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the fingerprint of a text, ignoring case and whitespace differences.

    A text of fewer than ``width`` words is treated as a single shingle. Null, empty and blank
    texts have no shingles and produce an empty fingerprint.
    """

    def hash_shingles(all_words: Column) -> Column:
        is_short = size(all_words).between(1, width - 1)
        single_shingle = array(xxhash64(all_words))
        return when(is_short, single_shingle).otherwise(window_hashes(all_words, width))

    return _bottom_k(let(words(lower(text)), hash_shingles), k)


def with_fingerprints(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
    *,
    text: str = "text"
) -> DataFrame:
    """Add ``fingerprint`` and ``n_shingles``, the estimated distinct shingle count, to each row.

    Rows are processed independently, so duplicates are kept and no shuffle is needed.
    """
    sketched = docs.withColumn("fingerprint", fingerprint(named(text), k, width))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("fingerprint"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets."""
    return _bottom_k(concat(left, right), k)


def merge_fingerprints(df: DataFrame, group: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Aggregate to one ``fingerprint`` per ``group``, such as a book's chapters or a site's pages.

    Each salt bucket is first reduced to its k smallest hashes, so no task receives an entire
    large group. Null keys form their own group, and null fingerprints are treated as empty.
    """
    hashes = df.select(
        named(group).alias("group"), explode_outer("fingerprint").alias("hash")
    )
    salt = pmod("hash", lit(shuffle_partitions(df.sparkSession)))
    rank = row_number().over(
        Window.partitionBy("group", salt).orderBy(asc_nulls_last("hash"))
    )
    smallest_hashes = (
        hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    )
    merged = smallest_hashes.groupBy("group").agg(_bottom_k(collect_list("hash"), k))
    return merged.toDF(group, "fingerprint")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""

    def overlap_ratio(sample: Column) -> Column:
        common = array_intersect(array_intersect(left, right), sample)
        return _ratio_or_one(size(common), size(sample))

    return let(merge(left, right, k), overlap_ratio)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty.

    If ``reference`` holds k hashes, only hashes up to its maximum are comparable. The result is
    null if ``query`` has none in that range, which can happen when its text is much shorter.
    """
    comparable = F.filter(
        query, lambda value: coalesce(value <= get(reference, k - 1), lit(True))
    )
    num_matches = size(array_intersect(query, reference))
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(num_matches, size(comparable))
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    fraction_below = (get(sketch, k - 1).cast("double") + 2.0**63) / 2.0**64
    estimate = F.round(try_divide(lit(k - 1), fraction_below))
    return greatest(estimate, size(sketch)).cast("long")


def to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a string with 16 hex digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(hex_string: Column) -> Column:
    hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(hashes, lambda value: conv(value, 16, -10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return when(denominator == 0, 1.0).otherwise(numerator / denominator)
