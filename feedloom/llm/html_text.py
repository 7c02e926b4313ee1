"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's density is
its characters per tag, penalized by its link ratio. The node with the largest sum of child
densities is the content root. The minimum density on the path from there to the body is the
threshold for including other nodes.

Density cannot distinguish a long notice or comment from an article, so ``html_furniture`` removes
that boilerplate first, and density sums get more weight where the markup indicates the article.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedloom.llm.columns import text_or_empty
from feedloom.llm.html_furniture import (
    declares_article,
    is_article,
    is_main,
    is_comment_thread,
    remove_boilerplate_nodes,
)
from feedloom.llm.html_tree import HEADING_TAGS, PROSE_TAGS, TEXT, Node, parse_page

# Tags that hold only a fragment of the text, never the whole article.
FRAGMENT_TAGS = PROSE_TAGS | {
    TEXT,
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "th",
    "caption",
    "hgroup",
    "header",
}

# Multiplier for density sums inside an element marked up as the article.
LANDMARK_WEIGHT = 4

# Distance from the headline, in characters of text, at which a density sum's weight is halved.
HALF_WEIGHT_CHARS = 200

# Minimum density sum of an additional article part, as a fraction of the content root's.
MIN_PART_SHARE = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``: article blocks in document order, one per line.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. All rows and other columns are preserved, but an existing ``text`` is overwritten. Runs
    in a single pass without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. There is no limit on page length
    or depth, and density ties go to the first subtree. Duplicate rows and nulls in other columns
    pass through. Empty input gives empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array([extract_page_text(page.as_py()) for page in html], pa.string())

    return pages.withColumn("text", extract_text_udf(text_or_empty("html"))).drop(
        "html"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    title, nodes = parse_page(html)
    body = nodes[0]
    link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    nodes = remove_boilerplate_nodes(nodes)
    for node in reversed(nodes):
        node.density = composite_density(node, link_ratio)
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT)
            parent.links += node.links
            parent.density_sum += node.density
    if body.chars == body.link_chars:
        return ""
    headline = _find_headline(nodes, title)
    path = list(_iter_path_to_root(_find_content_root(nodes, headline)))
    threshold = min(node.density for node in path)
    return "\n".join(
        _iter_text_blocks(
            _collect_article_parts(path, headline, threshold), set(path), threshold
        )
    )


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as the link ratio rises."""
    if node.chars == node.link_chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_penalty = (
        chars / (chars - node.link_chars) * node.link_chars + page_link_ratio * chars
    )
    base = math.log(max(link_penalty, 1) + math.e)
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return chars / tags * math.log(inverse_link_ratio, base)


def _find_content_root(nodes: list[Node], headline: Node | None) -> Node:
    """Return the nearest container at or above the node with the largest weighted density sum."""
    weights = {None: 1}
    for node in nodes:
        weight = weights[node.parent]
        if is_comment_thread(node):
            weight /= LANDMARK_WEIGHT
        elif node.parent and node.tag not in FRAGMENT_TAGS:
            weight *= (
                LANDMARK_WEIGHT if _has_h1_child(node) or declares_article(node) else 1
            )
        weights[node] = min(weight, LANDMARK_WEIGHT**2)
    for node, distance in _headline_distances(nodes, headline) if headline else ():
        weights[node] /= 1 + distance / HALF_WEIGHT_CHARS
    candidates = (node for node in nodes if node.chars > node.link_chars)
    densest = max(candidates, key=lambda node: node.density_sum * weights[node])
    return next(
        node for node in _iter_path_to_root(densest) if node.tag not in FRAGMENT_TAGS
    )


def _find_headline(nodes: list[Node], title: str) -> Node | None:
    """Return the first heading text node that is a prefix of the title and at least a third of it."""
    headings = (
        node for node in nodes if node.tag == TEXT and node.parent.tag in HEADING_TAGS
    )
    candidates = (node for node in headings if 3 * len(node.text) >= len(title))
    return next((node for node in candidates if title.startswith(node.text)), None)


def _headline_distances(
    nodes: list[Node], headline: Node
) -> Iterator[tuple[Node, int]]:
    """Yield each node with its distance from the headline in non-link characters.

    Nodes that do not extend past the headline get a large fixed distance.
    """
    lengths = (
        node.chars - node.link_chars if node.tag == TEXT else 0 for node in nodes
    )
    starts = dict(zip(nodes, accumulate(lengths, initial=0)))
    headline_end = starts[headline] + headline.chars - headline.link_chars
    for node, start in starts.items():
        is_above = start + node.chars - node.link_chars <= headline_end
        yield node, 4 * HALF_WEIGHT_CHARS if is_above else max(start - headline_end, 0)


def _collect_article_parts(
    path: list[Node], headline: Node | None, threshold: float
) -> list[Node]:
    """Return the content root and the siblings along its path that continue it, in document order."""
    if article := next(filter(is_article, path), None):
        return [article]
    content_root = path[0]
    headline_path = set(_iter_path_to_root(headline))
    has_headline = False
    parts = (
        _trim_to_prose(content_root.children)
        if content_root.tag == "body"
        else [content_root]
    )
    for node, parent in zip(path, path[1:]):
        if is_main(node):
            break
        has_headline = has_headline or node in headline_path or _has_h1_child(node)
        is_inner = parent.tag != "body" and not has_headline

        def is_continuation(sibling: Node) -> bool:
            if sibling in headline_path or sibling.tag in PROSE_TAGS - {"table"}:
                return is_inner or sibling in headline_path
            if sibling.kind != node.kind or sibling.density < threshold:
                return False
            is_named = bool(sibling.attributes.get("class")) or sibling.tag == "section"
            is_large = sibling.density_sum >= MIN_PART_SHARE * content_root.density_sum
            return is_named + is_inner + is_large >= 2

        index = parent.children.index(node)
        before = [] if has_headline else parent.children[:index]
        after = parent.children[index + 1 :]
        parts = [
            *filter(is_continuation, before),
            *parts,
            *filter(is_continuation, after),
        ]
    return parts


def _trim_to_prose(children: list[Node]) -> list[Node]:
    """Drop leading and trailing containers when the prose sits directly in the body."""
    prose_indices = [
        i
        for i, child in enumerate(children)
        if child.tag in FRAGMENT_TAGS and child.density
    ]
    trimmed = (
        children[prose_indices[0] : prose_indices[-1] + 1] if prose_indices else []
    )
    has_text = any(child.tag not in HEADING_TAGS for child in trimmed)
    return trimmed if has_text else children


def _has_h1_child(node: Node) -> bool:
    return any(child.tag == "h1" for child in node.children)


def _iter_text_blocks(
    parts: list[Node], path: set[Node], threshold: float
) -> Iterator[str]:
    """Yield text blocks, skipping comment threads and link-heavy containers below the threshold."""
    stack = parts[::-1]
    while stack:
        node = stack.pop()
        is_container = node.tag not in HEADING_TAGS and node.tag not in (
            "p",
            "li",
            "tr",
            "td",
            "th",
        )
        is_link_block = (
            is_container
            and node.density < threshold
            and 2 * node.link_chars > node.chars
        )
        if node.tag == TEXT:
            yield node.text
        elif node in path or not (is_link_block or is_comment_thread(node)):
            stack += reversed(node.children)


def _iter_path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
