"""Classify an HTML element's role from its tag and attributes."""

import re
from enum import Enum
from functools import lru_cache


class Role(Enum):
    PLAIN = "plain"
    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    HIDDEN = "hidden"


def _set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
HEADINGS = _set("h1 h2 h3 h4 h5 h6")
PARAGRAPHS = _set("p pre blockquote")
BLOCK = (
    HEADINGS
    | PARAGRAPHS
    | _set(
        "address article aside body caption center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup html legend li main menu nav ol search section summary "
        "table tbody td tfoot th thead tr ul"
    )
)
TEXT_TAGS = HEADINGS | PARAGRAPHS | _set("dl ol ul")
ROOT_TAGS = _set("page html body")
VOID = _set("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT = _set("iframe noembed noframes noscript script style textarea title")
IGNORED_TAGS = _set("audio button canvas datalist object select svg template video")
# Maps each start tag to the open elements it implicitly closes.
CLOSED_BY = {
    "li": _set("li"),
    "dd": _set("dd dt"),
    "dt": _set("dd dt"),
    "td": _set("td th"),
    "th": _set("td th"),
    "tr": _set("td th tr"),
    "p": HEADINGS,
} | dict.fromkeys(HEADINGS, HEADINGS)

# Tags and id, class or role keywords that indicate content or boilerplate.
CONTENT_TAGS = _set("article main")
CONTENT_WORDS = _set("article content entry main post story")
BOILERPLATE_TAGS = _set(
    "aside dialog fieldset footer form header label menu nav search"
)
ADVERT_WORDS = _set(
    "ad ads adsbygoogle adslot adv advert advertisement advertising adverts promo promoted "
    "promotion sponsor sponsored"
)
BOILERPLATE_WORDS = ADVERT_WORDS | _set(
    "alert aside banner breadcrumb breadcrumbs byline colophon comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer "
    "discussion foot footer gdpr header legal login masthead menu menubar meta modal nav navbar "
    "navigation newsletter notice notices pager pagination paywall popup rail recommended related "
    "replies reply respond responses search share sharing side sidebar signup skip social "
    "subscribe subscription tags toolbar topbar trending widget widgets"
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names like "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_WORDS = _set("category has no tag with without")


def get_role(tag: str, attributes: str) -> Role:
    """Return an element's role. Short tags are cached because sites repeat them on every page."""
    return (_classify_role if len(attributes) > 200 else _cached_role)(tag, attributes)


def _classify_role(tag: str, attributes: str) -> Role:
    if tag in ("html", "body"):
        return Role.PLAIN
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in IGNORED_TAGS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        return Role.HIDDEN
    words = set()
    names = (values.get(key, "") for key in ("id", "class", "role", "itemprop"))
    for name in " ".join(names).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if not parts & _MODIFIER_WORDS:
            words |= parts
    if tag not in BLOCK and words & ADVERT_WORDS:
        return Role.HIDDEN
    if tag in BOILERPLATE_TAGS or (words & BOILERPLATE_WORDS and tag != "main"):
        return Role.BOILERPLATE
    return Role.CONTENT if tag in CONTENT_TAGS or words & CONTENT_WORDS else Role.PLAIN


_cached_role = lru_cache(maxsize=20_000)(_classify_role)
