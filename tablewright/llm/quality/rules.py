"""Rule-based quality checks for documents and their hosts.

If most of a host's documents fail the rules, the rest are unlikely to be trustworthy either. Each
host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to the corpus,
so two failures out of three pages only reject a host if rates really vary that much between hosts.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    var_samp,
    when,
)

from tablewright.functions.columns import named
from tablewright.llm.expressions import (
    let,
    lines,
    null_to_empty,
    trim_whitespace,
    window_hashes,
    words,
)
from tablewright.llm.grouping import look_up_small
from tablewright.storage import materialize, scoped, materialize_by_size

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)
"""Minimum and maximum prior strength, as an effective sample size in documents."""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass the quality checks."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    mean: float
    strength: float


@scoped
def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the key, :func:`compute_text_metrics` columns and quality flags for each input row.

    ``base_failed`` flags texts that are too short or too repetitive; ``rules_failed`` also flags
    those with too many symbols. ``host_failure_rate`` is the smoothed fraction of the host's
    documents that failed. ``kept`` is true if the document passed and ``host_accepted`` is true.

    Null and empty texts have no words and fail. Duplicate rows are counted separately. Documents
    with a null host are unrelated, so they get a null rate and only document-level rules apply.
    """
    inputs = docs.select(
        named(key).alias("key"), named(host).alias("host"), named(text)
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_many_symbols = (
        100 * col("n_symbols") > limits.max_symbols_per_100_words * n_words
    )
    metrics = materialize(compute_text_metrics(inputs.toDF("key", "host", "text")))
    rule_results = metrics.withColumns(
        {"base_failed": base_failed, "rules_failed": base_failed | too_many_symbols}
    )

    with_host_rates = look_up_small(
        rule_results, col("host"), host_failure_rates(rule_results), col("key")
    )
    host_accepted = coalesce(
        col("host_failure_rate") <= limits.max_host_failure_rate, lit(True)
    )
    return with_host_rates.select(
        col("key").alias(key),
        *metrics.drop("key", "host").columns,
        "base_failed",
        (host_accepted & ~col("rules_failed")).alias("kept"),
        "rules_failed",
        "host_failure_rate",
        host_accepted.alias("host_accepted"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with text quality metrics.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    text = null_to_empty(col("text"))
    all_words = col("words")
    nonblank_lines = F.filter(lines(text), lambda line: trim_whitespace(line) != "")
    metrics = {
        "n_words": size(all_words),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(nonblank_lines, _count_duplicates),
        "n_repeat_words": let(
            window_hashes(all_words, REPEAT_WINDOW), _count_words_in_repeats
        ),
    }
    return (
        docs.withColumn("words", words(text))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop("text", "words")
    )


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return the posterior mean of the ``rules_failed`` rate for each ``host``."""
    host_counts = materialize_by_size(
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), count_if("rules_failed").alias("failures")
        )
    )
    mean, strength = fit_beta_prior(host_counts)
    posterior_mean = (col("failures") + mean * strength) / (col("documents") + strength)
    return host_counts.select("host", posterior_mean.alias("host_failure_rate"))


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so that a large one cannot dominate the prior. A rate observed on n
    documents has variance ``m (1 - m) (1/n + (1 - 1/n) r)``, where ``r = 1 / (strength + 1)``.
    """
    rate = col("failures") / col("documents")
    moments = host_counts.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = moments.first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not variance or mean_inverse_count == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting by hash makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """
    indexed_windows = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    by_hash = sort_array(indexed_windows)
    covered_count = let(let(by_hash, _repeated_window_starts), _count_covered_words)
    return when(_count_duplicates(windows) == 0, 0).otherwise(covered_count)


def _repeated_window_starts(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            *(get(by_hash, i + offset)["hash"] for offset in (-1, 1))
        )

    return sort_array(F.filter(by_hash, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count covered words, truncating each window at the next start to avoid double counting."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)
