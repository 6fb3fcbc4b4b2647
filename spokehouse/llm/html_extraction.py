"""Main-content extraction from web pages using composite text density.

Implements the method of Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each
element's characters per tag are discounted by its link ratio. The container whose children's densities
have the largest sum is the content root. The lowest density on the path from the body to that root is the
threshold that neighbouring elements must reach to be included. Text that the markup identifies as
boilerplate, such as a menu or an advert, counts as link text and is never returned.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from spokehouse.llm.corpus import apply_arrow_kernel, sanitize_text
from spokehouse.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Element,
    parse_page,
)

# Tag names, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer sidebar related share social newsletter subscribe signup "
    "cookie cookies consent notice popup modal comment comments replies".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)\S{0,40}?\b(?:has|with|no|tag|category)[-_]\S*")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Density sum multiplier for elements that a tag or headline marks as part of the article.
_MARKED_ARTICLE_WEIGHT = 4


def main_text(html: Column | str = "html") -> Column:
    """Extract a page's main text as whitespace-normalised blocks in document order, joined by two newlines.

    Null or empty markup and boilerplate-only pages return an empty string. Malformed markup is repaired,
    and there is no limit on page length or nesting depth.
    """
    return apply_arrow_kernel(
        sanitize_text(html), lambda: _extract_main_texts, "STRING"
    )


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_Page(html).main_text() for html in pages.to_pylist()), pa.string()
    )


@dataclass(slots=True)
class _SubtreeStats:
    """Counts aggregated over an element's subtree, with derived densities and flags."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    has_headline: bool = False
    has_paragraph: bool = False
    in_article: bool = False
    is_furniture: bool = False
    furniture_chars: int = 0

    @property
    def plain(self) -> int:
        return self.chars - self.link_chars


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and 0 for link-only text."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log((chars + 1) / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _visible_length(text: str) -> int:
    return len(" ".join(text.split()))


class _Page:
    def __init__(self, html: str):
        self._elements = parse_page(html)
        self._measures = {element: _SubtreeStats() for element in self._elements}
        self._mark_furniture()
        self._count()
        self._weigh()

    def main_text(self) -> str:
        blocks = (" ".join(block.split()) for block in self._blocks(self._content()))
        return "\n\n".join(filter(None, blocks))

    def _mark_furniture(self) -> None:
        for element in reversed(self._elements[1:]):
            stats = self._measures[element]
            parent_stats = self._measures[element.parent]
            stats.has_headline |= element.tag in ("h1", "main")
            parent_stats.has_headline |= stats.has_headline
            parent_stats.has_paragraph |= stats.has_paragraph or element.tag == "p"
        h1_parents = {
            element.parent for element in self._elements if element.tag == "h1"
        }
        h1_parents = {
            element
            for element in h1_parents
            if self._measures[element].has_paragraph and element.tag != "header"
        }
        for element in self._elements[1:]:
            stats = self._measures[element]
            parent_stats = self._measures[element.parent]
            stats.in_article = (
                parent_stats.in_article
                or element.tag in ("article", "main")
                or element in h1_parents
            )
            stats.is_furniture = (
                parent_stats.is_furniture or self._is_declared_furniture(element)
            )

    def _is_declared_furniture(self, element: Element) -> bool:
        attributes = element.attributes
        stats = self._measures[element]
        if "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        ):
            return True
        # An article's heading, or a wrapper around the whole article, is content regardless of its class or id.
        if stats.has_headline and (
            stats.in_article
            or stats.has_paragraph
            and element.tag in ("div", "section", "form")
        ):
            return element.tag in ("nav", "aside", "footer")
        if (
            element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        if element.tag in HEADINGS or element.parent.tag in ("pre", "code"):
            return False
        class_and_id = _STATE_CLASS.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        return not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _CLASS_WORD.findall(class_and_id))
        )

    def _count(self) -> None:
        for element in reversed(self._elements):
            stats = self._measures[element]
            stats.chars += sum(
                _visible_length(child)
                for child in element.children
                if isinstance(child, str)
            )
            is_link = stats.is_furniture or (
                element.tag == "a" and "href" in element.attributes
            )
            if is_link:
                stats.link_chars, stats.link_tags = stats.chars, stats.tags
            if element.parent is not None:
                parent_stats = self._measures[element.parent]
                parent_stats.chars += stats.chars
                parent_stats.tags += stats.tags + 1
                parent_stats.link_chars += stats.link_chars
                parent_stats.link_tags += stats.link_tags + is_link
                parent_stats.furniture_chars += (
                    stats.chars if stats.is_furniture else stats.furniture_chars
                )

    def _weigh(self) -> None:
        body_stats = self._measures[self._elements[0]]
        link_ratio = max(body_stats.link_chars / max(body_stats.chars, 1), 0.05)
        for element, stats in self._measures.items():
            stats.density = composite_density(
                stats.chars, stats.tags, stats.link_chars, stats.link_tags, link_ratio
            )
            if element.parent is not None:
                self._measures[element.parent].density_sum += stats.density
            if element.tag in CONTAINERS and stats.density:
                # Count a container's direct text nodes as one additional paragraph.
                direct_chars = sum(
                    _visible_length(child)
                    for child in element.children
                    if isinstance(child, str)
                )
                stats.density_sum += composite_density(
                    direct_chars, 0, 0, 0, link_ratio
                )

    def _heart(self) -> Element:
        """Find the content root: take the container with the largest weighted density sum and descend past wrappers."""

        def score(element: Element) -> float:
            stats = self._measures[element]
            return stats.density_sum * (
                _MARKED_ARTICLE_WEIGHT if stats.in_article else 1
            )

        content_root = max(
            (
                element
                for element in reversed(self._elements)
                if element.tag in CONTAINERS
            ),
            key=score,
        )
        while child := self._wrapped_by(content_root):
            content_root = child
        return content_root

    def _wrapped_by(self, element: Element) -> Element | None:
        """Return the child holding the main text, if its siblings are just noise inflating the parent's density sum."""
        children = [
            child
            for child in element.children
            if not isinstance(child, str) and self._measures[child].density
        ]
        articles = [child for child in children if child.tag in ("article", "main")]
        if (
            element.tag == "article"
            or len(articles) > 1
            or not articles
            and any(c.tag == "p" for c in children)
        ):
            return None
        for child in articles or children:
            stats = self._measures[child]
            is_main_content = stats.has_paragraph and (
                stats.has_headline or 2 * stats.plain > self._measures[element].plain
            )
            if is_main_content and child.tag in CONTAINERS:
                return child
        return None

    def _content(self) -> list[Element | str]:
        """Return the content root's enclosing article element, or else the root and the neighbours that continue it."""
        path = [self._heart()]
        while path[-1].parent is not None:
            path.append(path[-1].parent)
        if article := next(
            (element for element in path if element.tag == "article"), None
        ):
            return [article]
        threshold = min(self._measures[element].density for element in path)
        before, after = [], []
        for node in path[:-1]:
            siblings = [
                child for child in node.parent.children if not isinstance(child, str)
            ]
            index = siblings.index(node)
            for selected, candidates in (
                (before, reversed(siblings[:index])),
                (after, siblings[index + 1 :]),
            ):
                selected += [
                    sibling
                    for sibling in candidates
                    if self._continues(node, sibling, threshold, node is path[0])
                ]
        return [*reversed(before), path[0], *after]

    def _continues(
        self, node: Element, sibling: Element, threshold: float, is_content_root: bool
    ) -> bool:
        """Check if a sibling is the headline, or a dense enough match for ``node`` or text block beside the content root."""
        stats = self._measures[sibling]
        has_same_markup = (sibling.tag, sibling.attributes) == (
            node.tag,
            node.attributes,
        )
        is_match = has_same_markup and (
            bool(sibling.attributes) or sibling.tag == "section"
        )
        is_text = is_content_root and sibling.tag in TEXT_BLOCKS
        return sibling.tag == "h1" or (
            (is_match or is_text) and stats.density >= threshold
        )

    def _is_link_list(self, element: Element) -> bool:
        stats = self._measures[element]
        is_mostly_links = stats.plain < 0.2 * (stats.chars - stats.furniture_chars)
        return (
            is_mostly_links
            and element.tag in ("ul", "ol", "div", "section")
            and not stats.has_headline
        )

    def _blocks(self, nodes: list[Element | str]) -> Iterator[str]:
        """Yield the raw text between block boundaries. One ``<br>`` becomes a space; two in a row end a block."""
        stack: list[Element | str | None] = [None, *reversed(nodes)]
        block, after_break = [], False
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                block.append(node)
                after_break &= not node.strip()
                continue
            if node is None or node.tag in BLOCKS or (node.tag == "br" and after_break):
                yield "".join(block)
                block = []
            if node is not None and node.tag == "br":
                block.append(" ")
                after_break = True
            elif (
                node is not None
                and not self._measures[node].is_furniture
                and not self._is_link_list(node)
            ):
                stack += [None] * (node.tag in BLOCKS) + node.children[::-1]
