"""Remove boilerplate lines that appear on many different sites.

Raw line frequency is a poor signal because one site may repeat its own text a million times, so
distinct sites are counted instead. Each line gets a HyperLogLog sketch of its sites, which merges
in a regular aggregation and stays small regardless of the line's frequency. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.llm.expressions import let, lines, trim_whitespace, unique_column_name
from tablewright.llm.grouping import look_up_small
from tablewright.storage import materialize, scoped

STANDARD_ERRORS = 6
"""How many standard errors an estimate must be from the threshold to skip the exact count."""


@scoped
def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    sketch_bits: int = 10,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_lines_removed``.

    Lines are split on ``\\n`` and compared after trimming whitespace. With ``keep_first``, a line
    is kept in the document with the smallest key, so that a widely copied article is not removed
    from the corpus entirely.

    All rows are returned, including duplicates. Blank lines are never removed, null and empty texts
    are unchanged, and a text with all lines removed becomes empty. Null sites count as one site.
    """
    # The text hash distinguishes rows with duplicate or null keys.
    doc_key = struct(named(key).alias("key"), xxhash64(named(text)).alias("content"))
    exploded = docs.select(
        doc_key.alias("document"),
        xxhash64(named(site)).alias("site"),
        posexplode(transform(lines(named(text)), _line_hash)).alias("position", "line"),
    )
    occurrences = materialize(exploded.filter(col("line").isNotNull()))
    boilerplate = widespread_lines(occurrences, min_sites, sketch_bits)

    flagged = look_up_small(occurrences, col("line"), boilerplate, col("document"))
    first_doc = col("first_document")
    removals = (
        flagged.filter(
            first_doc != col("document") if keep_first else first_doc.isNotNull()
        )
        .groupBy("document")
        .agg(collect_set("position").alias("positions"))
    )
    removal_col = unique_column_name(docs, "removal")
    removals = materialize(
        removals.select(struct("document", "positions").alias(removal_col))
    )

    positions = col(removal_col)["positions"]
    cleaned_text = when(positions.isNotNull(), _remove_lines_at(named(text), positions))
    # Use a hash join on the small removals table to avoid sorting the texts.
    return (
        docs.join(
            removals.hint("shuffle_hash"),
            doc_key == col(removal_col)["document"],
            "left",
        )
        .withColumn(
            "n_lines_removed", coalesce(array_size(positions), lit(0)).cast("long")
        )
        .withColumn(text, cleaned_text.otherwise(named(text)))
        .drop(removal_col)
    )


@scoped
def widespread_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` distinct sites, and its ``first_document``."""
    margin = 1 + min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = col("estimate")
    line_stats = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        F.min("document").alias("first_document"),
    )
    candidates = materialize(line_stats.filter(estimate >= min_sites - margin))
    high_confidence = candidates.filter(estimate >= min_sites + margin)
    borderline = candidates.filter(estimate < min_sites + margin)
    confirmed = (
        look_up_small(occurrences, col("line"), borderline, col("document"))
        .filter(estimate.isNotNull())
        .groupBy("line", "first_document")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(
        high_confidence.drop("estimate").unionByName(confirmed.drop("sites"))
    )


def _line_hash(line: Column) -> Column:
    """Return a 128-bit hash, or null for a blank line. 64 bits collide at a trillion lines."""
    content = trim_whitespace(line)
    return when(content != "", unhex(md5(content)))


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(all_lines) - 1), positions)
        return array_join(
            transform(remaining, lambda position: all_lines[position]), "\n"
        )

    return let(lines(text), join_remaining_lines)
