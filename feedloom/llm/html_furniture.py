"""Remove boilerplate that text density cannot distinguish from an article, such as long notices."""

import re
from collections import defaultdict

from feedloom.llm.html_tree import HEADING_TAGS, PROSE_TAGS, TEXT, Node

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu aside header footer form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog "
    "alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header "
    "masthead footer sidebar side aside widget related recommended share sharing social tags ad "
    "ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies "
    "consent gdpr notice copyright popup modal newsletter subscribe signup login".split()
)
COMMENT_WORDS = frozenset(
    "comment comments reply replies respond responses discussion".split()
)

# Tags, roles and tokens that indicate the article. A class name must consist only of these tokens.
LANDMARKS = frozenset("main article h1".split())
ARTICLE_WORDS = frozenset("article post entry story main content body text".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")

# Modifier classes such as "has-sidebar" describe a wrapper's contents, not its own role.
WRAPPER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|without|tag|category)[-_]")

# Headings of comment sections and ads in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|replies|responses|leave a (?:reply|comment)|kommentare?"
    r"|commentaires?|comentarios?|advert(?:isement)?|sponsored|anzeige|publicité|publicidad)"
    r"[\W\d]*",
    re.IGNORECASE,
)

# Maximum lengths of a comment's byline and of a notice with a button.
MAX_BYLINE_CHARS = 60
MAX_NOTICE_CHARS = 500


def remove_boilerplate_nodes(nodes: list[Node]) -> list[Node]:
    """Prune boilerplate from the page tree in place and return the remaining nodes.

    Some pages wrap all content in a form or in a block named after its sidebar. A node is kept as a
    wrapper if it contains the main element, or a headline or article plus most of the page's text.
    """
    non_link_chars = {node: node.chars - node.link_chars for node in nodes}
    landmarks: dict[Node, set[str]] = defaultdict(set)
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        if found := LANDMARKS & {
            node.tag,
            node.attributes.get("role"),
            *landmarks.get(node, ()),
        }:
            landmarks[node] |= found
            landmarks[node.parent] |= found

    def is_wrapper(node: Node, labels: set[str]) -> bool:
        if "main" in landmarks[node]:
            return True
        if 2 * non_link_chars[node] <= non_link_chars[nodes[0]]:
            return False
        if labels & COMMENT_WORDS or node.tag in BOILERPLATE_TAGS - {"form"}:
            return landmarks[node] == {"h1", "article"}
        return bool(landmarks[node]) or is_named_article(node)

    in_article = {nodes[0]: False}
    for node in nodes[1:]:
        if node.parent not in in_article:
            continue
        labels = _get_markup_labels(node) - (
            {"header"} if in_article[node.parent] else set()
        )
        if node.tag in ("div", "section") and "h1" not in landmarks[node]:
            labels |= _infer_heuristic_labels(node, non_link_chars[node])
        if not labels or is_wrapper(node, labels):
            in_article[node] = in_article[node.parent] or declares_article(node)
    for node in in_article:
        node.children = [child for child in node.children if child in in_article]
    return list(in_article)


def is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def is_article(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("role") == "article"


def is_named_article(node: Node) -> bool:
    return any(
        tokens and tokens <= ARTICLE_WORDS for tokens in _tokenize_class_and_id(node)
    )


def declares_article(node: Node) -> bool:
    return is_main(node) or is_article(node) or is_named_article(node)


def is_comment_thread(node: Node) -> bool:
    """Return whether a node's entries share a tag and class and each start with a byline."""
    entries = [child for child in node.children if child.tag not in HEADING_TAGS]
    if len(entries) < 2 or any(
        entry.tag not in ("div", "li", "article") for entry in entries
    ):
        return False
    return all(
        entry.kind == entries[0].kind and _has_byline(entry) for entry in entries
    )


def _has_byline(entry: Node) -> bool:
    if len(entry.children) < 2 or entry.children[-1].tag in PROSE_TAGS - {"p"}:
        return False
    first = entry.children[0]
    while first.children and first.tag not in HEADING_TAGS:
        first = first.children[0]
    return (
        first.tag == TEXT
        and len(first.text) <= MAX_BYLINE_CHARS
        and first.text[-1] not in ".!?"
    )


def _get_markup_labels(node: Node) -> set[str]:
    labels = {node.tag} & BOILERPLATE_TAGS | {
        node.attributes.get("role")
    } & BOILERPLATE_ROLES
    for tokens in _tokenize_class_and_id(node):
        labels |= tokens & BOILERPLATE_WORDS | tokens & COMMENT_WORDS
    return labels


def _infer_heuristic_labels(node: Node, n_chars: int) -> set[str]:
    first = node
    while first.children:
        first = first.children[0]
    is_own_line = (
        first.parent is node
        or first.parent.tag in PROSE_TAGS
        and first.parent.parent is node
    )
    if is_own_line and COMMENT_HEADING_PATTERN.fullmatch(first.text):
        return {"comments"}
    is_single_paragraph = len(node.children) == 1 and node.children[0].tag in (
        "p",
        TEXT,
    )
    return (
        {"notice"}
        if node.has_button and is_single_paragraph and n_chars <= MAX_NOTICE_CHARS
        else set()
    )


def _tokenize_class_and_id(node: Node) -> list[set[str]]:
    """Tokenize each class name and the id. A heading's id is skipped as it only repeats its text."""
    if not node.attributes:
        return []
    element_id = "" if node.tag in HEADING_TAGS else node.attributes.get("id") or ""
    names = f"{node.attributes.get('class') or ''} {element_id}".split()
    relevant_names = (name for name in names if not WRAPPER_NAME_PATTERN.search(name))
    return [
        set(map(str.lower, NAME_TOKEN_PATTERN.findall(name))) for name in relevant_names
    ]
