"""Extract a page's visible text as one line per block, and align the lines of two pages."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements that end a line, have no end tag, or contain no visible text.
_BLOCK_TAGS = _parse_name_set("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre
    section summary table td th tr ul
""")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta source track wbr"
)
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = _parse_name_set("aside button dialog footer menu nav select svg")
_BOILERPLATE_KEYWORDS = _parse_name_set("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup
    promo related share sidebar sponsor sponsored
""")
# These words cancel a keyword match: "has-sidebar" does not mark the element as a sidebar.
_MODIFIERS = _parse_name_set("category closed has no open tag with without")
_ARTICLE_TAGS = _parse_name_set("article main")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# Boilerplate scores. A form or "content-sidebar-wrap" is only suspect, as it may wrap the article.
_PLAIN, _SUSPECT, _CERTAIN = range(3)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | ({_HIDDEN_TAGS_PATTERN})(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>?
        | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Line(NamedTuple):
    """A block's text, flagged from the markup as article content, boilerplate or a heading."""

    text: str
    in_article: bool
    is_furniture: bool
    is_heading: bool


class _Region:
    """An article or possible boilerplate element, with statistics on the text directly in it."""

    def __init__(
        self, parent: "_Region | None" = None, tag: str = "", score: int = _PLAIN
    ):
        self.parent = None if tag == "main" else parent
        self.tag = tag
        self.doubt = score
        self.in_article = tag in _ARTICLE_TAGS or bool(parent and parent.in_article)
        self.worst_doubt = max(
            score, self.parent.worst_doubt if self.parent else _PLAIN
        )
        self.n_chars, self.has_title = 0, False

    def merit(self) -> tuple:
        """Return a sort key that ranks regions by how likely they are to hold the main text."""
        is_article = self.tag == "article"
        return (
            self.worst_doubt < _CERTAIN,
            self.tag in _ARTICLE_TAGS,
            is_article and self.has_title,
            is_article and self.worst_doubt == _PLAIN,
            self.n_chars * (1 + self.has_title),
        )


def page_lines(html: str) -> list[Line]:
    """Return the non-empty blocks in page order, in linear time even for malformed HTML."""
    blocks: list[tuple[str, _Region, str]] = []
    fragments: list[str] = []
    regions = [_Region()]
    # One entry per open element: its tag, its region and its enclosing heading tag, if any.
    stack = [("", regions[0], "")]
    open_counts = Counter()

    def flush_line() -> None:
        if text := " ".join("".join(fragments).split()):
            _, region, heading = stack[-1]
            region.n_chars += len(text)
            region.has_title |= heading == "h1"
            blocks.append((text, region, heading))
        fragments.clear()

    parts = _MARKUP_PATTERN.split(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    fragments.append(unescape(parts[0]))
    for slash, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
        tag = (tag or "").lower()
        if fragments and tag in _BLOCK_TAGS:
            flush_line()
        if slash:
            while open_counts[tag]:
                if stack[-1][1:] != stack[-2][1:]:
                    flush_line()
                closed_tag = stack.pop()[0]
                open_counts[closed_tag] -= 1
                if closed_tag == tag:
                    break
        elif (
            tag
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or not attributes.endswith("/"))
        ):
            _, region, heading = stack[-1]
            if (
                score := _score_boilerplate(tag, attributes, region)
            ) or tag in _ARTICLE_TAGS:
                flush_line()
                regions.append(region := _Region(region, tag, score))
            stack.append((tag, region, tag if tag in _HEADING_TAGS else heading))
            open_counts[tag] += 1
        if text:
            fragments.append(unescape(text))
    flush_line()
    boilerplate = _find_boilerplate_regions(regions)
    return [
        Line(text, region.in_article, region in boilerplate, bool(tag))
        for text, region, tag in blocks
    ]


def _score_boilerplate(tag: str, attributes: str, parent: _Region) -> int:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.in_article):
        return _CERTAIN
    score = _SUSPECT if tag == "form" else _PLAIN
    if attributes and tag in _BLOCK_TAGS and tag not in ("html", "body", "main"):
        for label in (
            " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes)).lower().split()
        ):
            words = set(re.findall("[a-z]+", label))
            if words & _BOILERPLATE_KEYWORDS and not words & _MODIFIERS:
                score = max(
                    score, _CERTAIN if words <= _BOILERPLATE_KEYWORDS else _SUSPECT
                )
    return score


def _find_boilerplate_regions(regions: list[_Region]) -> set[_Region]:
    """Return flagged regions and their descendants, except the main region and its ancestors.

    When choosing the main region, an article tag and a title each offset one boilerplate point.
    """
    candidates = (
        region
        for region in regions
        if region.n_chars
        and (region.tag in _ARTICLE_TAGS) + region.has_title >= region.worst_doubt
    )
    main = max(candidates, key=_Region.merit, default=None)
    protected = set()
    boilerplate = set()
    while main:
        protected.add(main)
        main = main.parent
    for region in regions:
        if region not in protected and (region.doubt or region.parent in boilerplate):
            boilerplate.add(region)
    return boilerplate


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Uses Hirschberg's algorithm to keep memory usage linear.
    """
    shared = set(left).intersection(right)
    positions = [i for i, line in enumerate(left) if line in shared]
    a = [left[i] for i in positions]
    b = [line for line in right if line in shared]
    remaining = iter(b)
    if all(line in remaining for line in a):
        return positions
    mid = len(a) // 2
    split = int(
        np.argmax(_lengths(a[:mid], b) + _lengths(a[mid:][::-1], b[::-1])[::-1])
    )
    prefix = longest_common_subsequence(a[:mid], b[:split])
    suffix = longest_common_subsequence(a[mid:], b[split:])
    return [positions[i] for i in prefix] + [positions[mid + i] for i in suffix]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    b_array = np.array(b)
    row = np.zeros(len(b) + 1, np.int32)
    for line in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (b_array == line))
        )
    return row
