"""Tests for URL filtering. All URLs in this file are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tablewright.llm import jobs
from tablewright.llm.url_filters import (
    RULE_SCHEMA,
    RuleMiningConfig,
    judge_urls,
    mine_associations,
)
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import assert_rows

EXAMPLE_SCHEMA = "url string, blocked boolean"
WORDS = "free win news shop prize blog cash help".split()
TRACKING = "utm_source=feed&utm_medium=email&utm_campaign=spring&utm_term=sale&ref=partner&via=app"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://a.www.example.com/en/",
    "http://xwww.example.com/en/",
    "http://xwww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://É.net/es/\n?x",
    "http://x.net?/fr/",
    "a#b://x.net/fr/://y",
    "http://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000,
]


def pages(spark, urls):
    return create_local_table(spark, enumerate(urls), "page_id long, url string")


def reference_apply_rules(page_id: int, url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def examples(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked if the host has "cash", or has "free" with "prize" in the path."""
    rng, labelled_urls = random.Random(seed), []
    for i in range(count):
        first_word, second_word, path = rng.choices(WORDS, k=3)
        blocked = "cash" in (first_word, second_word) or (
            "free" in (first_word, second_word) and path == "prize"
        )
        labelled_urls.append(
            (f"http://{first_word}-{second_word}.test/{path}/{i}", blocked)
        )
    return labelled_urls


def reference_mine_rules(
    labelled_urls: list[tuple[str, bool]], config: RuleMiningConfig
) -> list[tuple]:
    match_counts = Counter()
    blocked_counts = Counter()
    for url, blocked in labelled_urls:
        parts = re.match(
            r"http://(?P<host>[^/]*)(?P<path>[^?]*)(?P<query>.*)", url
        ).groupdict()
        tokens = {
            f"{part_name}:{word}"
            for part_name, part in parts.items()
            for word in re.findall("[a-z]+", part)
        }
        for size in range(1, config.max_rule_tokens + 1):
            for itemset in combinations(sorted(tokens), size):
                match_counts[itemset] += 1
                blocked_counts[itemset] += blocked
    min_count = max(config.min_support * len(labelled_urls), config.min_examples)
    frequent_rules = [
        rule for rule in blocked_counts if blocked_counts[rule] >= min_count
    ]
    strong_rules = [
        rule
        for rule in frequent_rules
        if blocked_counts[rule] / match_counts[rule] >= config.min_confidence
    ]
    return [
        (
            list(rule),
            blocked_counts[rule] / len(labelled_urls),
            blocked_counts[rule] / match_counts[rule],
        )
        for rule in strong_rules
        if not any(set(other_rule) < set(rule) for other_rule in strong_rules)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    rules_df = create_local_table(
        spark, [*jobs.URL_RULES, (None, "/", "block")], RULE_SCHEMA
    )
    result_df = judge_urls(
        with_colliding_columns(pages(spark, EDGE_CASE_URLS), "host", "verdict"),
        rules_df,
    )
    expected = [reference_apply_rules(*page) for page in enumerate(EDGE_CASE_URLS)]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert_colliding_columns_preserved(result_df.collect())


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    labelled_urls = examples(0, 600)
    expected_rules = {}
    baskets = []
    for url, blocked in labelled_urls:
        _, *host_words, path = re.findall("[a-z]+", url)
        baskets.append(
            ({*(f"host:{word}" for word in host_words), f"path:{path}"}, blocked)
        )
    for size in (1, 2, 3):
        for itemset in combinations(
            sorted(set().union(*(tokens for tokens, _ in baskets))), size
        ):
            labels = [
                blocked for tokens, blocked in baskets if tokens.issuperset(itemset)
            ]
            is_minimal = not any(
                set(other_rule) < set(itemset) for other_rule in expected_rules
            )
            if is_minimal and sum(labels) >= max(6, 0.3 * len(labels)):
                expected_rules[itemset] = sum(labels) / 600, sum(labels) / len(labels)
    config = RuleMiningConfig(min_support=0.01, min_confidence=0.3)
    result_df = mine_associations(
        create_local_table(spark, labelled_urls * 2, EXAMPLE_SCHEMA), config
    )
    assert_rows(
        result_df.drop("anchor"),
        [(list(rule), *metrics) for rule, metrics in expected_rules.items()],
    )


@pytest.mark.parametrize(
    ("n_short", "n_long"), [(0, 6), (1, 5), (2, 4), (3, 3), (5, 1)]
)
def test_low_confidence_tokens_combine_into_rule_in_long_urls(spark, n_short, n_long):
    labelled_urls = [
        *((f"http://bets.org/{n}", True) for n in range(n_short)),
        *((f"http://bets.org/{n}?{TRACKING}", True) for n in range(n_long)),
        *((f"http://cash.test/{n}?{TRACKING}", True) for n in range(10)),
        *((f"http://news.test/{n}?{TRACKING}", False) for n in range(5)),
        *((f"http://{host}/?{TRACKING}", False) for host in ("bets.test", "news.org")),
        *(
            (f"http://{host}/{n}", False)
            for host in ("bets.test", "news.org")
            for n in range(20)
        ),
    ]
    pages_df = pages(spark, [url for url, _ in labelled_urls])
    rules_df = create_local_table(spark, [], RULE_SCHEMA)
    examples_df = create_local_table(spark, labelled_urls, EXAMPLE_SCHEMA)
    rows = judge_urls(
        pages_df, rules_df, examples_df, RuleMiningConfig(min_examples=6)
    ).collect()
    assert {row.association for row in rows} == {
        None,
        "host:cash",
        "host:bets host:org",
    }
    assert {row.url: row.verdict == "block" for row in rows} == dict(labelled_urls)


def test_mined_rules_match_brute_force_for_short_and_long_urls(spark):
    rng, labelled_urls = random.Random(3), []
    for i in range(400):
        words = rng.sample(WORDS, 4)
        blocked = {"free", "win", "prize"} <= set(words) or {"cash", "shop"} <= set(
            words
        )
        query = TRACKING if rng.random() < (0.97 if blocked else 0.2) else ""
        labelled_urls.append(
            (f"http://site.test/{'/'.join(words)}/{i}?{query}", blocked)
        )
    expected = reference_mine_rules(
        labelled_urls, config := RuleMiningConfig(min_examples=12)
    )
    assert ["path:free", "path:prize", "path:win"] in [rule for rule, *_ in expected]
    result_df = mine_associations(
        create_local_table(spark, labelled_urls, EXAMPLE_SCHEMA), config
    )
    assert_rows(result_df.drop("anchor"), expected)


def test_unseen_urls_are_classified_by_association_rules(spark):
    long_url = "http://cash.test/" + "/".join(a + b for a, b in combinations(WORDS, 2))
    labelled_urls = [
        *examples(1, 800),
        *((f"{long_url}/{n}", True) for n in range(9)),
        ("x", None),
    ]
    unseen_urls = examples(2, 300)
    rules_df = create_local_table(
        spark, [("cash-help.test", "/", "allow")], RULE_SCHEMA
    )
    pages_df = pages(spark, [url for url, _ in unseen_urls])
    rows = judge_urls(
        pages_df, rules_df, create_local_table(spark, labelled_urls, EXAMPLE_SCHEMA)
    ).collect()
    expected = {
        url: blocked and "//cash-help." not in url for url, blocked in unseen_urls
    }
    assert {row.url: row.verdict == "block" for row in rows} == expected
    assert {row.association for row in rows} == {
        None,
        "host:cash",
        "host:free path:prize",
    }


def test_url_verdicts_job_applies_rules_and_blocks_unwanted_hosts(spark, sample_dir):
    results_by_id = {
        row.page_id: row for row in jobs.url_verdicts(spark, sample_dir).collect()
    }
    for page in read_sample_rows(sample_dir, "pages"):
        row, expected = results_by_id[page["page_id"]], reference_apply_rules(
            page["page_id"], page["url"]
        )
        assert row[:4] == expected[:4]
        assert row.verdict == ("block" if row.association else expected[4])
    flagged_hosts = {row.host for row in results_by_id.values() if row.association}
    assert flagged_hosts and all(
        re.search("casino|bets|pills|adult|spam|ads", host) for host in flagged_hosts
    )


def test_empty_table_has_no_verdicts(spark):
    assert (
        judge_urls(
            pages(spark, []), create_local_table(spark, [], RULE_SCHEMA)
        ).collect()
        == []
    )
