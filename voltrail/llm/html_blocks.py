"""Extract text blocks from a web page, excluding those that the markup identifies as boilerplate."""

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html import unescape
from itertools import batched, groupby
from typing import NamedTuple

# Matches comments, raw text elements, start and end tags, and declarations. Any of them may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe|noscript)(?=[\s/>]) (?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*(\d{8})\d*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    template tfoot th thead tr ul""".split()
)
_PAGE_TAGS = frozenset("html head body".split())
# Elements that are implicitly closed by the next start tag of the same name.
_LIST_AND_TABLE_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles, and class or id tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# A class such as has-sidebar or tag-social describes the page, not the element.
_MODIFIER_NAMES = frozenset("category has no tag with".split())

_PLAIN, _FURNITURE, _HEADER, _ARTICLE, _MAIN = range(5)

# Outside an explicit article, a block with more than this fraction of its characters in links counts as navigation.
_MAX_LINK_DENSITY = 2 / 3


class Page(NamedTuple):
    """A page's text `blocks` in document order, and whether the article could be located from the markup."""

    blocks: list[str]
    is_located: bool


class _Element:
    __slots__ = ("tag", "kind", "parent", "block_depth", "in_link")

    def __init__(self, tag: str, kind: int, parent: "_Element | None"):
        self.tag = tag
        self.kind = kind
        self.parent = parent
        self.block_depth = parent.block_depth + (tag in _BLOCK_TAGS) if parent else 0
        self.in_link = tag == "a" or (parent is not None and parent.in_link)


class _TextRun(NamedTuple):
    """Text between two tags, with its `block` index and innermost enclosing `element`."""

    block: int
    element: _Element
    text: str


def parse_page(html: str) -> Page:
    """Extract candidate article text blocks, decoding character references and collapsing whitespace."""
    elements, runs = _parse_html(html)
    retained = _remove_boilerplate(elements)
    runs = [run for run in runs if run.element in retained]
    article = _locate_article(retained, runs)
    if article:
        article_subtree = {article}
        article_subtree.update(
            element for element in retained if element.parent in article_subtree
        )
        runs = [run for run in runs if run.element in article_subtree]

    blocks = []
    for _, group in groupby(runs, lambda run: run.block):
        block_runs = list(group)
        if (article and article.kind == _ARTICLE) or not _is_link_dense(block_runs):
            blocks.append(
                " ".join(
                    "".join(_decode_entities(run.text) for run in block_runs).split()
                )
            )
    return Page(list(filter(None, blocks)), article is not None)


def _parse_html(html: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse HTML into elements (parents first) and text runs. Unmatched end tags are ignored, as in a browser."""
    leading_text, *tokens = _MARKUP_PATTERN.split(
        html.removeprefix("\N{BYTE ORDER MARK}")
    )
    current, block_index = _Element("", _PLAIN, None), 0
    elements = [current]
    runs = [_TextRun(block_index, current, leading_text)]
    open_by_tag = defaultdict(list)

    def close_element(element: _Element) -> _Element:
        inner = current
        while open_by_tag[inner.tag].pop() is not element:
            inner = inner.parent
        return element.parent

    for _, slash, tag, attributes, text in batched(tokens, 5):
        if tag and (tag := tag.lower()) not in _PAGE_TAGS:
            is_block = tag in _BLOCK_TAGS
            tag_stack = open_by_tag[tag]
            block_index += is_block
            if slash:
                if tag_stack and (
                    is_block
                    or tag in _BOILERPLATE_TAGS
                    or tag == "a"
                    or _is_in_same_block(tag_stack[-1], current)
                ):
                    current = close_element(tag_stack[-1])
            elif tag not in _VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                if is_block and open_by_tag["p"]:
                    current = close_element(open_by_tag["p"][-1])
                if (
                    tag_stack
                    and tag in _LIST_AND_TABLE_TAGS
                    and _is_in_same_block(tag_stack[-1], current)
                ):
                    current = close_element(tag_stack[-1])
                current = _Element(tag, _classify_element(tag, attributes), current)
                tag_stack.append(current)
                elements.append(current)
        if text:
            runs.append(_TextRun(block_index, current, text))
    return elements, runs


def _is_in_same_block(outer: _Element, inner: _Element) -> bool:
    return outer.block_depth == inner.block_depth


@lru_cache(maxsize=1_024)
def _classify_element(tag: str, attributes: str) -> int:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = values.get("role", "").lower()
    name_tokens = set()
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        # Skip headings, whose ids are usually slugs of the heading text.
        if not parts & _MODIFIER_NAMES and not re.fullmatch(r"h\d", tag):
            name_tokens |= parts
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or name_tokens & _BOILERPLATE_NAMES
    ):
        return _FURNITURE
    if "article" in (tag, role):
        return _ARTICLE
    if "main" in (tag, role):
        return _MAIN
    return _HEADER if tag == "header" or "header" in name_tokens else _PLAIN


def _remove_boilerplate(elements: list[_Element]) -> dict[_Element, None]:
    """Return the elements outside boilerplate and page headers, in document order.

    Ancestors of the main element, or of an article with a headline, are retained as wrappers even if they are
    classified as boilerplate.
    """
    root, *descendants = elements
    in_content, wrappers = set(), set()
    in_content.update(
        node
        for node in descendants
        if node.kind in (_ARTICLE, _MAIN) or node.parent in in_content
    )
    for element in reversed(descendants):
        if (
            element in wrappers
            or element.kind == _MAIN
            or (element.tag == "h1" and element in in_content)
        ):
            wrappers.add(element.parent)

    retained = {root: None}
    for element in descendants:
        is_boilerplate = element.kind == _FURNITURE or (
            element.kind == _HEADER and element not in in_content
        )
        if element.parent in retained and (element in wrappers or not is_boilerplate):
            retained[element] = None
    return retained


def _locate_article(
    elements: dict[_Element, None], runs: list[_TextRun]
) -> _Element | None:
    """Return the element that contains the article, or None if it can't be located.

    Prefer an explicit article with the headline or at least a third of the text, then the main element, then the
    headline's innermost ancestor that contains most, but not all, of the text.
    """
    n_chars, root = Counter(), next(iter(elements))
    for run in runs:
        n_chars[run.element] += len(run.text.strip())
    with_headline = {element for element in elements if element.tag == "h1"}
    for element in reversed(elements):
        n_chars[element.parent] += n_chars[element]
        if element in with_headline:
            with_headline.add(element.parent)

    articles = [element for element in elements if element.kind == _ARTICLE]
    primary_articles = [
        article
        for article in articles
        if article in with_headline or 3 * n_chars[article] >= n_chars[root]
    ]
    if candidates := primary_articles or [
        element for element in elements if element.kind == _MAIN
    ]:
        return max(
            candidates, key=lambda element: (element in with_headline, n_chars[element])
        )
    containers = [
        node
        for node in elements
        if node in with_headline
        and node.tag != "h1"
        and 2 * n_chars[node] > n_chars[root]
    ]
    return (
        containers[-1]
        if containers and n_chars[containers[-1]] < n_chars[root]
        else None
    )


def _is_link_dense(runs: list[_TextRun]) -> bool:
    n_link_chars = sum(len(run.text.strip()) for run in runs if run.element.in_link)
    return n_link_chars > _MAX_LINK_DENSITY * sum(len(run.text.strip()) for run in runs)


def _decode_entities(text: str) -> str:
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text
    )
