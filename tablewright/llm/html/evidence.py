"""Features and markup labels used to classify each block as content or boilerplate."""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

from tablewright.llm.html import markup
from tablewright.llm.html.blocks import Block, Element, Page
from tablewright.llm.html.markup import Role

MAIN_CONTENT_MIN_RATIO = 0.6
"""Fraction of an element's weighted prose a child must exceed for the search to descend into it."""
SIGN_WEIGHT = 4
"""Prose length multiplier, applied once for containing a title and again for content markup."""
MAX_NOTICE_LENGTH = 300
MIN_MENU_LINKS = 3

# Patterns for legal notices and calls to action, and for headings that mark the end of the article.
_NOTICE = re.compile(
    r"©|rights reserved|cookies|privacy policy|terms of (?:use|service)|newsletter|subscribe"
    r"|sign (?:up|in)|log in|advertisement|sponsored|share (?:this|on)|follow us|read more"
)
_TRAILING_SECTION_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?"
    r"(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)


class Features(NamedTuple):
    """The inputs of the block classifier; its weights have the same fields."""

    bias: float
    length: float
    link_share: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    reads_like_notice: float
    in_main_element: float


class Evidence(NamedTuple):
    """Per-block features and markup labels: 1 for content, -1 for boilerplate, 0 if unlabelled."""

    features: list[Features]
    marks: list[int]


def collect_evidence(page: Page) -> Evidence:
    labels = _propagate_markup_labels(page)
    excluded = [
        block.is_boilerplate or labels[block.element] < 0 for block in page.blocks
    ]
    main_subtree = {_find_main_element(page, excluded)}
    for element in page.elements:
        if element.parent in main_subtree:
            main_subtree.add(element)
    # Teasers and layout columns also use content markup, so only trust it inside the main element.
    block_labels = [
        -1 if is_excluded else labels[block.element] * (block.element in main_subtree)
        for block, is_excluded in zip(page.blocks, excluded)
    ]
    return Evidence(
        [_extract_block_features(b, b.element in main_subtree) for b in page.blocks],
        block_labels,
    )


def _extract_block_features(block: Block, in_main_element: bool) -> Features:
    text, tag = block.text, block.element.tag
    return Features(
        1.0,
        math.log1p(len(text) / 6) / 3,
        block.link_share,
        text[-1] in '.!?…。"”',
        tag in markup.PARAGRAPHS,
        tag == "h1",
        len(text) < MAX_NOTICE_LENGTH and _NOTICE.search(text.lower()) is not None,
        in_main_element,
    )


def _subtree_totals(
    page: Page, values: list[tuple[Element, float]]
) -> Counter[Element]:
    """Sum the values over each element and its descendants."""
    totals: Counter[Element] = Counter()
    for element, value in values:
        totals[element] += value
    for element in page.elements[:0:-1]:
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _prose_lengths(page: Page, blocks: list[Block]) -> Counter[Element]:
    return _subtree_totals(
        page, [(b.element, len(b.text) * (1 - b.link_share)) for b in blocks]
    )


def _propagate_markup_labels(page: Page) -> dict[Element, int]:
    """Propagate labels down the tree. Descendants of boilerplate are always boilerplate."""
    prose = _prose_lengths(page, page.blocks)
    tag_counts = {
        tag: _subtree_totals(
            page, [(element, 1) for element in page.elements if element.tag == tag]
        )
        for tag in ("h1", "article", "main")
    }
    content_counts = _subtree_totals(
        page, [(el, 1) for el in page.elements if el.role is Role.CONTENT]
    )
    trailing_headings = {
        block.element
        for block in page.blocks
        if block.element.tag in markup.HEADINGS - {"h1"}
        and _TRAILING_SECTION_HEADING.fullmatch(block.text)
    }
    root, *descendants = page.elements

    def is_false_positive(element: Element) -> bool:
        """An article's own header, or a wrapper, form or unclosed menu around the article."""
        if element.tag in markup.HEADINGS | {"header"} and labels[element.parent] > 0:
            return True
        if element.tag == "form" and prose[element] > 0.9 * prose[root]:
            return prose[element] > 3 * MAX_NOTICE_LENGTH or element in tag_counts["h1"]
        is_landmark = element.tag in markup.BOILERPLATE_TAGS - {"form"}
        has_article = element in tag_counts["h1"] and (
            not is_landmark or element in tag_counts["article"]
        )
        has_article |= (
            not is_landmark and 0 < content_counts[element] == content_counts[root]
        )
        in_content_region = (
            labels[element.parent] > 0 or 2 * prose[element] > prose[root]
        )
        return element in tag_counts["main"] or (has_article and in_content_region)

    labels, ended_containers = {root: 0}, set()
    for element in descendants:
        if element in trailing_headings:
            ended_containers.add(element.parent)
        if labels[element.parent] < 0 or element.parent in ended_containers:
            labels[element] = -1
        elif element.role is Role.BOILERPLATE and not is_false_positive(element):
            labels[element] = -1
        else:
            labels[element] = (
                1 if element.role is Role.CONTENT else labels[element.parent]
            )
    return labels


def _find_main_element(page: Page, excluded: list[bool]) -> Element:
    """Descend from the root while a single child container holds most of the prose."""
    blocks = [
        block for block, is_excluded in zip(page.blocks, excluded) if not is_excluded
    ]
    prose = _prose_lengths(page, blocks)
    block_counts = _subtree_totals(page, [(block.element, 1) for block in blocks])
    link_counts = _subtree_totals(
        page, [(block.element, 1) for block in page.blocks if block.link_share > 0.5]
    )
    title_counts = _subtree_totals(page, [(el, 1) for el in prose if el.tag == "h1"])
    content_counts = _subtree_totals(
        page, [(el, 1) for el in prose if el.role is Role.CONTENT]
    )
    children = defaultdict(dict)
    for element, length in prose.items():
        num_signals = (element in title_counts) + (element in content_counts)
        children[element.parent][element] = length * SIGN_WEIGHT**num_signals

    def is_article_fragment(candidate: Element) -> bool:
        """Detect a paragraph or list, one of several similar sections, or text next to a title."""
        parent = candidate.parent
        siblings = children[candidate.parent].keys() - {candidate}
        sibling_tags = {sibling.tag for sibling in siblings}
        if candidate.tag in markup.TEXT_TAGS or (
            block_counts[candidate] == 1 and parent.tag not in markup.ROOT_TAGS
        ):
            return True
        if "h1" in sibling_tags and (
            "p" in sibling_tags or link_counts[parent] < MIN_MENU_LINKS
        ):
            return True
        has_matching_sibling = any(
            (s.tag, s.attributes) == (candidate.tag, candidate.attributes)
            for s in siblings
        )
        return (
            has_matching_sibling
            and link_counts[parent] < MIN_MENU_LINKS
            and parent.tag not in markup.ROOT_TAGS
        )

    main = page.elements[0]
    while main.tag != "article" and (weights := children[main]):
        direct_length = prose[main] - sum(prose[child] for child in weights)
        best_child = max(weights, key=weights.get)
        if weights[best_child] <= MAIN_CONTENT_MIN_RATIO * (
            direct_length + sum(weights.values())
        ):
            break
        if is_article_fragment(best_child):
            break
        main = best_child
    return main
