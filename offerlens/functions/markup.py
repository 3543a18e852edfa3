"""Extract raw fields from a captured HTML page. They are interpreted downstream in Spark.

Pages make up most of the input, so no DOM tree is built. A single regex tokenizes each page into
tags and text, and each distinct tag's attributes are parsed only once per batch of pages.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from html import unescape

from offerlens.settings import DEFAULT_SITE, Site

# CSS classes of product image containers.
_IMAGE_CONTAINER_PATTERN = re.compile(r"Hero|gallery|(?<!\S)swiper(?!\S)", re.ASCII)

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ )"""
# Captures tags and skips scripts, styles, comments and declarations. Each alternative can also
# match up to the end of the input, so a truncated page is still scanned in a single pass.
_TOKEN_PATTERN = re.compile(
    rf"""<(?: (?! (?i:script|style) [\s/>] )
              ( /?+ [a-zA-Z] [^>=]*+ (?: {_ATTRIBUTE_VALUE_PATTERN} [^>=]*+ )*+ >?+ )
            | (?i: script | style ) (?: [^>=/]++ | /(?!>) | {_ATTRIBUTE_VALUE_PATTERN} )*+ />
            | (?i: script (?: [^<]++ | <(?!/script[\s/>]) )*+ [^>]*+ >? )
            | (?i: style (?: [^<]++ | <(?!/style[\s/>]) )*+ [^>]*+ >? )
            | !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | [!?] [^>]*+ >?
          )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# Character references can exceed int()'s digit limit. Eight digits are already beyond Unicode.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Tag:
    """A start or end tag. ``roles`` classifies the element for extraction, e.g. as a heading."""

    name: str = ""
    opens: bool = False
    closes: bool = False
    roles: list[str] = field(default_factory=list)
    attributes: dict[str, str] = field(default_factory=dict)


def _parse_tag(
    source: str | None, selectors: Mapping[str, tuple[str, re.Pattern]]
) -> Tag:
    """Parse the text after a tag's ``<``. Skipped or truncated tokens return a no-op tag."""
    if source is None or not source.endswith(">"):
        return Tag()
    (name, *_), *pairs = _ATTRIBUTE_PATTERN.findall(source)
    name = name.lower()
    if source.startswith("/"):
        return Tag(name, closes=True)
    attributes = {key.lower(): unescape("".join(value)) for key, *value in pairs}
    roles = [
        role
        for role, (key, pattern) in selectors.items()
        if key in attributes and pattern.search(attributes[key])
    ]
    if name in ("h1", "img") or (name == "a" and "href" in attributes):
        roles.append(name)
    has_content = name not in VOID_ELEMENTS and not _is_self_closing(source)
    return Tag(name, opens=has_content, roles=roles, attributes=attributes)


def _is_self_closing(source: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    if not source.endswith("/>"):
        return False
    *_, last_match = _ATTRIBUTE_PATTERN.finditer(source)
    return last_match.end() <= len(source) - 2


class TagCache(dict):
    """Parsed tags keyed by source text. Shared across a site's pages, since most tags repeat."""

    def __init__(self, site: Site = DEFAULT_SITE) -> None:
        product_pattern, offer_pattern = (
            "|".join(map(re.escape, markers))
            for markers in (site.product_cards, site.offer_cards)
        )
        self._marks = {
            "product card": ("data-testid", re.compile(rf"\A(?:{product_pattern})\Z")),
            "offer card": ("class", re.compile(offer_pattern)),
            "picture frame": ("class", _IMAGE_CONTAINER_PATTERN),
        }

    def __missing__(self, source: str | None) -> Tag:
        return self.setdefault(source, _parse_tag(source, self._marks))


class HtmlPage:
    """An HTML page as a flat list of tags. Elements are identified by their start tag's index.

    An end tag closes the nearest open element with the same name and any elements opened after
    it. Unmatched end tags are ignored, and unclosed elements extend to the end of the page.
    """

    def __init__(self, html: str, tag_cache: TagCache) -> None:
        tokens = _TOKEN_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self._text_before = tokens[0::2]
        self._tags = tags = [tag_cache[source] for source in tokens[1::2]]
        self._ends = ends = [0] * len(tags)
        self.by_role: dict[str, list[int]] = defaultdict(list)
        open_elements: list[int] = []
        open_by_name: dict[str, list[int]] = defaultdict(list)
        for position, tag in enumerate(tags):
            if not tag.closes:
                for role in tag.roles:
                    self.by_role[role].append(position)
                if tag.opens:
                    open_elements.append(position)
                    open_by_name[tag.name].append(position)
            elif matching_starts := open_by_name[tag.name]:
                start = matching_starts.pop()
                ends[start] = position
                while (inner := open_elements.pop()) != start:
                    open_by_name[tags[inner].name].pop()
                    ends[inner] = position
        for start in open_elements:
            ends[start] = len(tags)

    def first_inside(self, element: int, role: str) -> Tag | None:
        """Return the start tag of the element's first descendant with the given role, if any."""
        candidates = self.by_role[role]
        next_idx = bisect_right(candidates, element)
        if next_idx < len(candidates) and candidates[next_idx] < self._ends[element]:
            return self._tags[candidates[next_idx]]
        return None

    def text(self, element: int) -> str:
        """Return an element's text content, excluding comments, scripts and styles."""
        fragments = self._text_before[element + 1 : self._ends[element] + 1]
        return "".join(map(unescape, filter(None, fragments)))


def _get_attribute(tag: Tag | None, name: str) -> str | None:
    return None if tag is None else tag.attributes.get(name)


def listing_facts(page: HtmlPage) -> dict[str, object]:
    """Extract the first link from each product card, or None for a card without a link."""
    links = (page.first_inside(card, "a") for card in page.by_role["product card"])
    return {"hrefs": [_get_attribute(link, "href") for link in links]}


def product_facts(page: HtmlPage) -> dict[str, object]:
    """Extract the first heading and product image, and each offer card's text and logo alt text."""
    headings = page.by_role["h1"]
    images = (
        page.first_inside(container, "img")
        for container in page.by_role["picture frame"]
    )
    return {
        "heading": page.text(headings[0]) if headings else None,
        "picture": _get_attribute(next(filter(None, images), None), "src"),
        "cards": [
            (page.text(card), _get_attribute(page.first_inside(card, "img"), "alt"))
            for card in page.by_role["offer card"]
        ],
    }
