"""Separate a page's main content from its boilerplate using a minimum cut.

Each text block is a node. A logistic classifier gives the cost of labelling the block as content or
boilerplate, and these costs are its source and sink capacities. Blocks that are adjacent or close
in the DOM tree are connected by edges that penalise different labels. The maximum flow then gives
the optimal labelling of the whole page, so a short line inside the article is kept and a long one
surrounded by menus is dropped.
"""

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from tablewright.functions.columns import named
from tablewright.llm.batches import with_computed_columns
from tablewright.llm.html.blocks import Block, Element, parse_page
from tablewright.llm.html.evidence import Features, collect_evidence
from tablewright.llm.html.min_cut import find_source_side

PRIOR_WEIGHTS = Features(
    bias=-3.2,
    length=1.2,
    link_share=-6.0,
    ends_sentence=0.4,
    is_paragraph=0.5,
    is_title=3.0,
    reads_like_notice=-2.5,
    in_main_element=4.5,
)
"""Default classifier weights before fitting to a corpus. These and all costs below are log-odds."""
PRIOR_REGULARIZATION = 0.05
MARKUP_LOG_ODDS = {1: 2.0, 0: 0.0, -1: -15.0}
ADJACENT_COST = 0.2
SIBLING_COST = 1.3
COUSIN_COST = 0.4
SAME_ROW_COST = 0.3
_CAPACITY_SCALE = 1000


def extract_main_text(
    pages: DataFrame,
    weights: Features = PRIOR_WEIGHTS,
    *,
    keep_html: bool = False,
    html: str = "html",
) -> DataFrame:
    """Add ``text``, the main content of each page, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined in page order with blank lines. All rows are kept and no shuffle is needed.
    The text is empty if the page is null, empty or has no main content.
    """

    def extract(documents: pa.Array) -> list[pa.Array]:
        texts = [
            html_to_main_text(document or "", weights)
            for document in documents.to_pylist()
        ]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return with_computed_columns(
        pages, html, extract, "text string, n_chars long", consume=not keep_html
    )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 1000,
    max_blocks: int = 100,
    *,
    key: str = "page_id",
    html: str = "html",
) -> Features:
    """Train the classifier on blocks labelled by the corpus's own markup, such as ``<nav>``.

    The model can then classify blocks without semantic markup. It samples up to ``max_blocks``
    evenly spaced blocks from each of ``max_pages`` pages, selected by key hash. The weights are
    regularised towards ``PRIOR_WEIGHTS``, which are returned as is if no block has a label.
    """

    def extract_labelled_blocks(documents: pa.Array) -> list[pa.Array]:
        rows = []
        for document in documents.to_pylist():
            blocks = zip(*collect_evidence(parse_page(document or "")))
            labelled = [
                [float(label > 0), *map(float, features)]
                for features, label in blocks
                if label
            ]
            rows.append(labelled[:: len(labelled) // max_blocks + 1])
        return [pa.array(rows, pa.list_(pa.list_(pa.float64())))]

    hashed_pages = pages.select(xxhash64(named(key)), named(html)).toDF(
        "ticket", "html"
    )
    sampled_hashes = hashed_pages.select("ticket").orderBy("ticket").limit(max_pages)
    sampled_pages = hashed_pages.join(broadcast(sampled_hashes), "ticket", "left_semi")
    deduplicated = sampled_pages.groupBy("ticket").agg(F.min("html").alias("html"))
    blocks = with_computed_columns(
        deduplicated,
        "html",
        extract_labelled_blocks,
        "blocks array<array<double>>",
        True,
    )
    values = (
        blocks.toArrow()
        .sort_by("ticket")["blocks"]
        .combine_chunks()
        .flatten()
        .flatten()
    )
    examples = values.to_numpy().reshape(-1, 1 + len(PRIOR_WEIGHTS))
    return (
        _fit_logistic(examples[:, 1:], examples[:, 0])
        if len(examples)
        else PRIOR_WEIGHTS
    )


def html_to_main_text(html: str, weights: Features = PRIOR_WEIGHTS) -> str:
    page = parse_page(html)
    terminal_capacities = [
        round(
            _CAPACITY_SCALE * (math.sumprod(weights, features) + MARKUP_LOG_ODDS[label])
        )
        for features, label in zip(*collect_evidence(page))
    ]
    edges = (
        (a, b, round(_CAPACITY_SCALE * cost))
        for a, b, cost in _smoothness_edges(page.blocks)
    )
    is_content = find_source_side(terminal_capacities, edges)
    return "\n\n".join(block.text for block in compress(page.blocks, is_content))


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the previous block and, if not adjacent, to the previous same-tag sibling."""
    last_sibling_index = {}
    for index, block in enumerate(blocks):
        element = block.element
        parent = block.element.parent
        if index:
            previous = blocks[index - 1].element
            yield index - 1, index, ADJACENT_COST + _pairwise_cost(previous, element)
        sibling_index = last_sibling_index.get((parent, element.tag), index)
        if sibling_index < index - 1:
            yield sibling_index, index, SAME_ROW_COST
        last_sibling_index[parent, element.tag] = index


def _pairwise_cost(first: Element, second: Element) -> float:
    first_parent = first.parent or first
    second_parent = second.parent or second
    if first_parent in (second, second_parent) or second_parent is first:
        return SIBLING_COST
    if first_parent.parent is second_parent or second_parent.parent is first_parent:
        return COUSIN_COST
    return 0.0


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> Features:
    """Fit a logistic regression, using an upper bound on the Hessian so steps cannot overshoot."""
    prior = np.array(PRIOR_WEIGHTS)
    hessian_bound = features.T @ features / (
        4 * len(labels)
    ) + PRIOR_REGULARIZATION * np.eye(len(prior))
    weights = prior.copy()
    for _ in range(100):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = errors @ features / len(labels) + PRIOR_REGULARIZATION * (
            weights - prior
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return Features(*weights.round(3).tolist())
