"""Heuristics for classifying page elements by their tags, roles, class names and headings."""

import re
from functools import lru_cache

# Boilerplate ("page furniture") levels, followed by content levels.
ARTICLE_HEADER, FURNITURE = 1, 2
MAIN, ARTICLE = 1, 2

CONTAINER_TAGS = frozenset(
    "article aside center div footer form main nav section td".split()
)

# Tags, roles and class name keywords that identify boilerplate and article content.
LANDMARK_TAGS = frozenset("aside footer header nav".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navigation "
    "newsletter notice notification pager pagination paywall popup promo rail recommended related replies reply "
    "respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar trending widget".split()
)
HEADER_WORDS = frozenset("head header".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())

# Headings that introduce reader comments or related links.
TRAILING_SECTION_HEADING = re.compile(
    r"(?:\d+ |no |readers?'? |user )?(?:comments?|comentarios?|commentaires?|kommentare?|replies|responses)"
    r"(?: ?\(\d+\))?:?|leave a (?:comment|reply)|related (?:articles|links|posts|stories)|you m(?:ay|ight) also like",
    re.IGNORECASE,
)

# Class names such as "has-sidebar", "tag-social" or "comments-open" describe a state or topic, not the element.
_STATE_CLASS = re.compile(
    r"(?<![a-z])(?:(?:category|has|is|no|tag|with|without)[-_]\S*|[a-z]++[-_](?:closed|disabled|enabled|free|open)\b)"
)
_CLASS_WORD = re.compile("[A-Z]+(?![a-z])|[A-Za-z][a-z]*")

# Captures the keyword in a name with a position prefix or container suffix, such as "topnav" or "adbox".
_COMPOUND = re.compile(
    "(?:bottom|global|left|main|page|reader|right|site|sub|top|user)?([a-z]+?)"
    "(?:area|bar|block|body|box|container|form|links|list|section|slot|text|unit|wrap|wrapper)?"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(maxsize=4096)
def marks(tag: str, attribute_text: str, inherited_level: int) -> tuple[int, int]:
    """Return an element's boilerplate level and content level, based on its tag, role, id and class names."""
    if tag in ("html", "head", "body"):
        return 0, 0
    attribute_words = [
        word.lower()
        for word in _CLASS_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    ]
    words = {
        tag,
        *attribute_words,
        *(_COMPOUND.fullmatch(word)[1] for word in attribute_words),
    }
    if tag in BOILERPLATE_TAGS or (words & BOILERPLATE_WORDS and tag != "main"):
        return FURNITURE, inherited_level
    own_level = ARTICLE if words & ARTICLE_WORDS else MAIN if words & MAIN_WORDS else 0
    content_level = (
        max(inherited_level, own_level) if tag in CONTAINER_TAGS else inherited_level
    )
    if words & HEADER_WORDS:
        return (
            ARTICLE_HEADER if inherited_level or content_level == ARTICLE else FURNITURE
        ), content_level
    return 0, content_level


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its ``style``, ``hidden`` or ``aria-hidden`` attribute."""
    is_hidden_by_style = bool(_HIDING_STYLE.search(attributes.get("style", "")))
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
