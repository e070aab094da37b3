"""Keyword heuristics for classifying HTML elements. The model learns how much weight to give each hint."""

import re

NO_HINT, CONTENT_HINT, MIXED_HINT, CLUTTER_HINT = range(4)

# Keywords common in the tag, id, class or role of main content elements.
_CONTENT_KEYWORDS = frozenset(
    "article articlebody body content entry headline main post prose story text".split()
)
# Keywords that can mark either a page header or an article header, or that only describe layout.
_LAYOUT_KEYWORDS = frozenset("has head header heading layout no with wrapper".split())
# Keywords and prefixes that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"(ad|ads|adv|aside|bio|button|cta|foot|form|label|meta|more|rail|select|side|tags|top)$"
    r"|adsby|advert|alert|author|banner|bottom|breadcrumb|byline|comment(?!ary)|complementary|consent|contentinfo"
    r"|cookie|copyright|dialog|disclaimer|discuss|disqus|feedback|footer|gdpr|hidden|legal|login|masthead|menu|modal"
    r"|nav|newsletter|notice|notif|overlay|pager|pagination|paywall|popular|popup|promo|recommend|related|repl[iy]"
    r"|respon[ds]e?s?$|search|shar[ei]|sidebar|signup|social|sponsor|subscri|teaser|toolbar|topbar|trending|widget"
)
_DESCRIPTOR_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def classify_element(tag: str, descriptors: str) -> int:
    """Return the hint for an element based on keywords in its tag and descriptors."""
    words = {tag, *map(str.lower, _DESCRIPTOR_WORD_PATTERN.findall(descriptors))}
    has_content_keyword = not words.isdisjoint(_CONTENT_KEYWORDS)
    has_layout_keyword = not words.isdisjoint(_LAYOUT_KEYWORDS)
    if any(map(_BOILERPLATE_PATTERN.match, words)):
        return (
            MIXED_HINT
            if not words.isdisjoint(("has", "no", "with", "layout"))
            else CLUTTER_HINT
        )
    return (
        MIXED_HINT
        if has_layout_keyword
        else CONTENT_HINT if has_content_keyword else NO_HINT
    )
