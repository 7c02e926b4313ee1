"""Parse HTML into a tree of block elements with the counts needed to compute text density."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table figure figcaption".split()
)

# Elements whose content is not rendered as page text.
IGNORED_TAGS = frozenset(
    "title script style template noscript noframes iframe object svg canvas audio video map "
    "select datalist textarea button".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "div section article main header footer nav aside menu form fieldset legend dialog details "
    "summary address center hgroup caption thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (tags it closes, scope boundaries). The nearest open tag in the first set is
# implicitly closed, unless a tag in the second set lies in between.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

TEXT = "#text"


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a ``TEXT`` leaf holding the text between two block boundaries.

    ``chars``, ``link_chars``, ``tags`` and ``links`` cover only the node itself until ``html_text``
    aggregates them over its subtree. Inline markup other than links is discarded.
    """

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    has_button: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.tag, self.attributes.get("class")


def parse_page(html: str) -> tuple[str, list[Node]]:
    """Return the page title and nodes in document order, body first. Repairs malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return " ".join(builder.title.split()), builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.nodes = [Node("body")]
        self.block = self.nodes[0]
        self.stack: list[tuple[str, bool]] = []
        self.open: Counter[str] = Counter()
        self.hiding = 0
        self.pieces: list[str] = []
        self.link_chars = 0
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and self.open["p"]:
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self.hiding:
                self._end_text()
            return
        attributes = dict(attrs)
        if tag == "a" and "name" in attributes and "href" not in attributes:
            return
        is_hidden = tag in IGNORED_TAGS or bool(attributes) and _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            self._end_text()
            self.block = self._add(Node(tag, self.block, attributes))
        self.stack.append((tag, is_hidden))
        self.open[tag] += 1
        self.hiding += is_hidden
        self.block.has_button |= tag == "button"
        self.links += tag == "a" and not self.hiding

    def handle_endtag(self, tag):
        while self.open[tag]:
            closed_tag, was_hidden = self.stack.pop()
            self.open[closed_tag] -= 1
            self.hiding -= was_hidden
            if closed_tag in BLOCK_TAGS:
                self._end_text()
                self.block = self.block.parent
            if closed_tag == tag:
                return
        if tag == "p":
            self._end_text()

    def handle_data(self, data):
        if self.open["title"]:
            self.title = self.title or data
        if not self.hiding:
            self.pieces.append(data)
            if self.open["a"]:
                self.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment like browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_text()

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]):
        if any(self.open[tag] for tag in tags_to_close):
            nearest = next(
                tag
                for tag, _ in reversed(self.stack)
                if tag in tags_to_close or tag in scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)

    def _end_text(self):
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                counts = {
                    "chars": len(text),
                    "link_chars": self.link_chars,
                    "links": self.links,
                }
                self._add(Node(TEXT, self.block, text=text, tags=self.links, **counts))
            self.pieces, self.link_chars, self.links = [], 0, 0

    def _add(self, node: Node) -> Node:
        self.block.children.append(node)
        self.nodes.append(node)
        return node


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
