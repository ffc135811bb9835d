"""URL filtering with explicit host and path rules, followed by mined association rules.

FP-growth finds the frequent itemsets of URL tokens among blocked examples; for long URLs, itemsets
are counted level by level instead. Itemsets that predict "blocked" with high confidence across all
examples become rules, unless a shorter rule subsumes them. An inverted index on one token of each
rule finds the candidate rules for a URL.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from tablewright.functions.columns import named
from tablewright.llm.expressions import let, null_to_empty
from tablewright.llm.grouping import look_up, look_up_small, shuffle_partitions
from tablewright.storage import (
    create_local_table,
    materialize,
    scoped,
    materialize_by_size,
)

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
ASSOCIATION_SCHEMA = (
    "tokens array<string>, anchor string, support double, confidence double"
)

# Host name keywords that indicate gambling, adult, pharmacy-spam and advertising sites.
UNWANTED_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling lottery payday pills poker porn "
    "slots spam viagra warez xxx"
).split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least ``min_examples`` blocked examples, which must make up at least
    ``min_support`` of all examples. ``basket_tokens`` only affects performance. FP-growth
    enumerates all 2**n subsets of n tokens, so it only runs on examples with at most that many
    tokens; for longer ones, itemsets are counted level by level up to ``max_rule_tokens``.
    """

    min_support: float = 0.001
    min_examples: int = 3
    min_confidence: float = 0.95
    max_rule_tokens: int = 3
    basket_tokens: int = 10


def extract_host(url: Column) -> Column:
    """Extract the text from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def extract_url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, prefixed with their URL component, e.g. ``host:shop``."""

    def tokenize(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = regexp_extract(null_to_empty(url), r"://[^?#]*\?([^#]*)", 1)
    token_arrays = (
        tokenize("host", extract_host(url)),
        tokenize("path", extract_path(url)),
        tokenize("query", query),
    )
    return array_distinct(concat(*token_arrays))


@scoped
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    examples: DataFrame | None = None,
    mining: RuleMiningConfig = RuleMiningConfig(),
    *,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``association`` and ``verdict`` (allow or block).

    A row of ``rules`` (``RULE_SCHEMA``) matches its host and all subdomains, by path prefix. The
    longest matching rule applies, with ties resolved in favour of blocking. Any other URL is
    blocked if a mined rule matches, which is reported in ``association``, and otherwise allowed.

    Rules are mined from ``examples``, with the columns ``url`` and ``blocked``. If it is omitted,
    labels are derived from the pages: a URL is labelled blocked if an explicit rule blocks it, or
    if no rule matches and the host contains one of ``UNWANTED_HOST_WORDS``.

    All input rows are preserved, including duplicates. A URL that is null or lacks ``://`` has an
    empty host and path and is allowed. Unlabelled examples and rules without a host are ignored.
    """
    url_col = null_to_empty(named(url))
    urls = materialize(pages.select(url_col.alias("url")).distinct())
    urls_with_rules = materialize(
        urls.join(_match_longest_rules(urls, rules), "url", "left")
    )
    if examples is None:
        unwanted_tokens = lit([f"host:{word}" for word in UNWANTED_HOST_WORDS])
        has_unwanted_token = arrays_overlap(
            extract_url_tokens(col("url")), unwanted_tokens
        )
        examples = urls_with_rules.withColumn(
            "blocked", coalesce(col("verdict") == BLOCK, has_unwanted_token)
        )

    unmatched_urls = urls_with_rules.filter(col("rule").isNull()).select("url")
    best_rule = F.min(
        struct(-col("confidence"), array_join("tokens", " ").alias("name"))
    )
    association_matches = (
        _match_token_rules(unmatched_urls, mine_associations(examples, mining))
        .groupBy("url")
        .agg(best_rule["name"].alias("association"), lit(BLOCK).alias("verdict"))
    )
    all_matches = urls_with_rules.filter(col("rule").isNotNull()).unionByName(
        association_matches, True
    )
    verdicts = all_matches.select("url", "rule", "association", "verdict")
    return look_up(pages, url_col, verdicts, named(key)).withColumns(
        {
            "host": extract_host(url_col),
            "path": extract_path(url_col),
            "verdict": coalesce("verdict", lit(ALLOW)),
        }
    )


@scoped
def mine_associations(
    examples: DataFrame, mining: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules whose ``tokens`` predict a blocked URL, with ``support`` and ``confidence``.

    ``anchor`` is the rule's least frequent token, used as its index key. Duplicate examples are
    counted once.
    """
    labelled = examples.select("url", col("blocked").cast("boolean")).dropna()
    labelled = materialize(labelled.distinct())
    total_count, blocked_count = labelled.agg(count("*"), count_if("blocked")).first()
    min_count = max(mining.min_support * total_count, mining.min_examples, 1)
    if blocked_count < min_count:
        return create_local_table(examples.sparkSession, [], ASSOCIATION_SCHEMA)

    postings = labelled.withColumn("token", explode(extract_url_tokens(col("url"))))
    frequent_tokens = materialize_by_size(
        _count_examples_by(postings, "token").filter(col("blocks") >= min_count)
    )
    confidence = col("blocks") / col("fits")
    # A token that forms a rule on its own cannot be part of any other minimal rule.
    low_confidence_tokens = frequent_tokens.filter(confidence < mining.min_confidence)
    baskets = materialize(
        _build_baskets(postings.filter("blocked"), low_confidence_tokens)
    )
    singletons = frequent_tokens.select(array("token").alias("tokens"))
    candidate_dfs = _candidates(baskets, math.ceil(min_count), mining)
    itemsets = reduce(lambda acc, df: acc.union(df), candidate_dfs, singletons)
    candidates = itemsets.filter(size("tokens") <= mining.max_rule_tokens).distinct()

    match_counts = _count_examples_by(
        _match_token_rules(
            labelled,
            _select_anchor_tokens(materialize_by_size(candidates), frequent_tokens),
        ),
        "tokens",
        "anchor",
    )
    strong_rules = match_counts.filter(
        (col("blocks") >= min_count) & (confidence >= mining.min_confidence)
    )
    scored_rules = strong_rules.withColumns(
        {"support": col("blocks") / total_count, "confidence": confidence}
    )
    return _prune_redundant_rules(
        materialize_by_size(scored_rules.drop("fits", "blocks"))
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``url`` with a match."""
    host = extract_host(concat(lit("://"), "host"))
    entry = struct(null_to_empty(col("path")).alias("path"), "verdict")
    rules_by_host = materialize_by_size(
        rules.filter((host != "") & col("verdict").isNotNull())
        .groupBy(host.alias("domain"))
        .agg(collect_set(entry).alias("entries"))
    )
    max_depth = rules_by_host.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def domain_suffixes(labels: Column) -> Column:
        depths = sequence(lit(1), least(size(labels), lit(max_depth)))
        return transform(
            depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

    url = col("url")
    domains = urls.withColumn(
        "domain", explode(let(split(extract_host(url), r"\."), domain_suffixes))
    )
    rule = concat("domain", "path")
    return (
        look_up_small(domains, col("domain"), rules_by_host, url)
        .select("url", "domain", inline("entries"))
        .filter(extract_path(url).startswith(col("path")))
        .groupBy("url")
        .agg(
            F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("longest")
        )
        .select("url", "longest.rule", "longest.verdict")
    )


def _count_examples_by(examples: DataFrame, *group_cols: str) -> DataFrame:
    counts = count("*").alias("fits"), count_if("blocked").alias("blocks")
    return examples.groupBy(*group_cols).agg(*counts)


def _build_baskets(postings: DataFrame, eligible_tokens: DataFrame) -> DataFrame:
    return (
        look_up_small(postings, col("token"), eligible_tokens, col("url"))
        .filter(col("fits").isNotNull())
        .groupBy("url")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .drop("url")
    )


def _candidates(
    baskets: DataFrame, min_count: int, mining: RuleMiningConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``tokens`` covering every candidate in at least ``min_count`` baskets.

    Support may be split between short and long baskets. The two thresholds are chosen so that an
    itemset below both occurs in fewer than ``min_count`` baskets in total.
    """
    is_short = size("tokens") <= mining.basket_tokens
    n_short, n_long = baskets.agg(count_if(is_short), count_if(~is_short)).first()
    min_count_short = min_count - min(n_long, min_count // 2)
    min_count_long = min_count - min(n_short, min_count_short - 1)
    if n_short >= min_count_short:
        fp_growth = FPGrowth(
            itemsCol="tokens", minSupport=(min_count_short - 0.5) / n_short
        )
        itemsets = fp_growth.fit(baskets.filter(is_short)).freqItemsets
        yield itemsets.select(sort_array("items").alias("tokens"))
    if n_long >= min_count_long:
        yield from _iter_frequent_itemsets(
            baskets.filter(~is_short), min_count_long, mining.max_rule_tokens
        )


def _iter_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the itemsets of 1, 2, ... ``max_size`` tokens found in at least ``min_count`` baskets.

    Only frequent itemsets are extended, each with the tokens that follow it in its sorted basket.
    """
    prefixes = (
        # Fix the partition count: coalescing by size would ignore the compute cost of a basket.
        materialize(baskets.groupBy(col("tokens").alias("rest")).count())
        .repartition(shuffle_partitions(baskets.sparkSession), "rest")
        .withColumn("tokens", array().cast("array<string>"))
    )
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", posexplode("rest").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "count",
        )
        support_counts = candidates.groupBy("tokens").agg(
            F.sum("count").alias("blocks")
        )
        frequent_itemsets = materialize_by_size(
            support_counts.filter(col("blocks") >= min_count)
        )
        yield frequent_itemsets.select("tokens")
        with_support = look_up_small(
            candidates, col("tokens"), frequent_itemsets, col("rest")
        )
        prefixes = with_support.filter(col("blocks").isNotNull())


def _select_anchor_tokens(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn("token", explode("tokens"))
    with_counts = look_up_small(exploded, col("token"), frequent_tokens, col("tokens"))
    rarest_token = F.min(struct("fits", "token"))["token"]
    return with_counts.groupBy("tokens").agg(rarest_token.alias("anchor"))


def _match_token_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    return _join_contained_rules(
        urls.withColumn("held", extract_url_tokens(col("url"))), rules
    ).drop("held")


def _join_contained_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``held`` array."""
    index = rules.groupBy("anchor").agg(
        collect_list(struct(*rules.columns)).alias("rules")
    )
    probes = df.withColumn("token", explode("held"))
    return (
        look_up_small(probes, col("token"), materialize_by_size(index), col("held"))
        .select(*df.columns, inline("rules"))
        .filter(size(array_except("tokens", "held")) == 0)
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a strict superset of another rule's tokens."""
    subset_pairs = _join_contained_rules(
        rules.select(col("tokens").alias("held")), rules
    )
    redundant = subset_pairs.filter(size("tokens") < size("held")).select(
        col("held").alias("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")
