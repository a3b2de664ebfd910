"""Parse HTML into a flat list of text blocks in a single linear pass that tolerates malformed input."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Zones inferred from the enclosing markup, from least to most likely to be content. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Container ID for blocks that are not grouped under a container element.
WHOLE_PAGE = 0

# Inline tags do not split a block, void tags have no end tag, and implicitly closed tags may omit it before a sibling.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Elements that group the blocks inside them.
_CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)

# Tags, and keywords in a class, id or role, that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Classes with these prefixes describe a state or topic (e.g. has-sidebar, tag-cookies) and are ignored.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}
              (?:(?<=/)>|.*?(?:</(?P=unseen)\s*+>|\Z))
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
            | [!?/][^>]*+>?
         )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}


class Block(NamedTuple):
    """A text block. ``heading`` is the heading level (0 if none), and ``container`` identifies its grouping element."""

    text: str
    words: int
    link_density: float
    heading: int
    zone: int
    container: int


class _Element(NamedTuple):
    """An open element. ``container`` is the container ID for its own text, and ``inner`` the one for its children."""

    tag: str = ""
    zone: int = UNMARKED
    link: bool = False
    heading: int = 0
    hidden: bool = False
    container: int = WHOLE_PAGE
    inner: int = WHOLE_PAGE


def text_blocks(html: str) -> list[Block]:
    """Return the page's visible blocks in order, with HTML entities decoded and whitespace collapsed."""
    blocks = []
    for runs in _runs_by_block(html):
        if words := "".join(text for text, _ in runs).split():
            run_lengths = [(len(text.strip()), element) for text, element in runs]
            link_chars = sum(length for length, element in run_lengths if element.link)
            _, primary = max(run_lengths, key=lambda run: run[0])
            density = link_chars / sum(length for length, _ in run_lengths)
            blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    density,
                    primary.heading,
                    primary.zone,
                    primary.container,
                )
            )
    return blocks


def _runs_by_block(html: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's text runs, each paired with its innermost enclosing element."""
    stack, open_counts = [_Element()], Counter()
    runs, cursor = [], 0

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for markup in _MARKUP.finditer(html):
        if markup.start() > cursor and not stack[-1].hidden:
            runs.append((_decode_entities(html[cursor : markup.start()]), stack[-1]))
        cursor = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "br":
            runs.append((" ", stack[-1]))
        elif tag and tag not in _INLINE_TAGS and runs:
            yield runs
            runs = []
        if markup["end"] or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag):
            close_tag(tag)
        if tag and not markup["end"] and tag not in _VOID_TAGS:
            if stack[-1].tag == "p" and tag not in _INLINE_TAGS:
                close_tag("p")
            stack.append(
                _open_element(tag, markup["attributes"], stack[-1], markup.end())
            )
            open_counts[tag] += 1
    yield (
        runs
        if stack[-1].hidden
        else [*runs, (_decode_entities(html[cursor:]), stack[-1])]
    )


def _decode_entities(text: str) -> str:
    # Replace overlong numeric references first: Python raises on parsing integers with thousands of digits.
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _open_element(
    tag: str, raw_attributes: str, parent: _Element, position: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return _Element(
        tag,
        _classify_zone(tag, attributes, parent.zone),
        # An unclosed link must not mark subsequent paragraphs as link text.
        (tag == "a" and "href" in attributes) or (parent.link and tag != "p"),
        parent.heading if tag in _INLINE_TAGS else _HEADING_LEVELS.get(tag, 0),
        hidden or parent.hidden,
        parent.container if tag in _INLINE_TAGS else parent.inner,
        position if tag in _CONTAINER_TAGS else parent.inner,
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    """Return an element's zone. Elements inside boilerplate inherit that zone unless their tag or role is ``main``."""
    if tag in ("html", "body"):
        return UNMARKED
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    words = {
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_WORD.findall(name)
    }
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    # A header inside an article contains the headline, so it is not boilerplate.
    if parent_zone == FURNITURE or (
        boilerplate_hints
        and not (parent_zone == ARTICLE and boilerplate_hints == {"header"})
    ):
        return FURNITURE
    if tag == "article" or words & _ARTICLE_WORDS:
        return ARTICLE
    return max(parent_zone, MAIN) if words & _MAIN_WORDS else parent_zone
