"""Non-recursive HTML tree builder that tolerates malformed markup as browsers do."""

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Groups of element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "body div section article main td center form header footer nav aside".split()
)
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption "
    "address details summary fieldset hgroup hr".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "a": (["a"], []),
}


@dataclass(eq=False, repr=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: list["Element | str"] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unrendered = 0

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end(self, tags, scope_tags=()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                tag = self._open.pop().tag
                self._depths[tag].pop()
                self._unrendered -= tag in _UNRENDERED_TAGS

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if not self._unrendered:
            if tag in BLOCKS:
                self._end(["p"])
                self._end(HEADINGS if tag == "p" or tag in HEADINGS else [])
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        self._unrendered += tag in _UNRENDERED_TAGS
        if not self._unrendered:
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag):
        if tag in HEADINGS:
            self._end(HEADINGS)
        elif (
            tag in BLOCKS
            or tag in _UNRENDERED_TAGS
            or tag == "a"
            or self._open[-1].tag == tag
        ):
            self._end([tag])
        else:
            self._end([tag], BLOCKS)

    def handle_data(self, data):
        if not self._unrendered:
            self._open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> list[Element]:
    """Return the rendered elements in document order, starting with the body. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("﻿"))
    builder.close()
    return builder.elements
