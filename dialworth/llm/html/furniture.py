"""Boilerplate detection based on a page's markup.

Text density cannot distinguish an article from a long comment or notice, but tags, classes and
roles often can.
"""

import re
from collections import Counter

from dialworth.llm.html.tree import HEADING_TAGS, Node
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

_BOILERPLATE_TAGS = frozenset(["nav", "aside", "footer", "menu", "dialog", "form"])
# Words in a class, id or role that indicate boilerplate, unless combined with a layout word.
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar"
    " topbar masthead banner footer foot contentinfo copyright"
    " sidebar side aside complementary widget related recommended trending popular"
    " share sharing social newsletter subscribe signup login search"
    " cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay hidden"
    " ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo"
    " comment comments commentlist reply replies respond responses discussion disqus".split()
)
_LAYOUT_WORDS = frozenset(
    ["has", "with", "without", "no", "tag", "category", "overflow"]
)
_PAGE_HEADER_WORDS = frozenset(["header", "site", "page", "top", "main"])
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words that themes also use on the article's wrapper element, as in "content-sidebar-wrap".
_WRAPPER_WORDS = frozenset(
    ["sidebar", "side", "widget", "nav", "navbar", "menu", "footer"]
)
# Headings that identify a boilerplate container when it has no descriptive label.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?(?:comments?|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|most (?:read|popular)|advertisement|share this)[\W\d]*",
    re.IGNORECASE,
)


def find_boilerplate(nodes: list[Node]) -> list[bool]:
    """Return a mask of the nodes in boilerplate such as menus, notices, ads, forms and comments."""
    stats = _SubtreeStats(nodes)
    flagged = stats.declared()
    is_boilerplate = _mark_subtrees(nodes, flagged)
    if wrappers := stats.misnamed_wrappers(flagged, is_boilerplate):
        return _mark_subtrees(nodes, flagged - wrappers)
    return is_boilerplate


class _SubtreeStats:
    """Per-subtree statistics: non-link text length and presence of ``h1``, ``main`` and ``p``."""

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes, self._plain = nodes, [0] * len(nodes)
        for node in reversed(nodes[1:]):
            self._plain[node.parent] += (
                self._plain[node.index] + node.chars - node.link_chars
            )
        self._above_title, self._above_main, self._above_paragraph = (
            _find_ancestors(nodes, self._tagged(tag)) for tag in ("h1", "main", "p")
        )

    def declared(self) -> set[int]:
        """Return the indices of nodes flagged as boilerplate by tag, label, heading or position."""
        nodes = self._nodes
        flagged = set()
        scope_tags = [""] * len(self._nodes)
        n_articles = Counter(nodes[index].parent for index in self._tagged("article"))
        seen_main_article = False
        for node in nodes[1:]:
            scope, is_reply = scope_tags[node.parent], False
            scope_tags[node.index] = (
                node.tag if node.tag in ("article", "main") else scope
            )
            if node.tag == "article":
                in_list = n_articles[node.parent] > 1
                has_title = node.index in self._above_title
                is_reply = not has_title and (
                    scope == "article" or (in_list and seen_main_article)
                )
                seen_main_article |= not in_list and node.index in self._above_paragraph
            is_flagged = (
                is_reply
                or _has_boilerplate_markup(node, bool(scope))
                or self._is_headed(node)
            )
            if is_flagged and not self._wraps_page(node):
                flagged.add(node.index)
        return flagged

    def misnamed_wrappers(
        self, flagged: set[int], is_boilerplate: list[bool]
    ) -> set[int]:
        """Return the flagged nodes that are just layout wrappers, if almost no content remains."""
        nodes = self._nodes
        if not all(is_boilerplate[index] for index in self._tagged("p")):
            return set()
        remaining_chars = sum(
            node.chars - node.link_chars
            for node in nodes
            if not is_boilerplate[node.index]
        )
        ancestors = _find_ancestors(nodes, [*flagged, *self._tagged("article")])
        return {
            index
            for index in flagged & ancestors & self._above_paragraph
            if self._plain[index] > max(self._plain[0] / 2, 10 * remaining_chars)
            and _is_possible_wrapper(nodes[index])
        }

    def _tagged(self, tag: str) -> list[int]:
        return [node.index for node in self._nodes if node.tag == tag]

    def _is_headed(self, node: Node) -> bool:
        """Return whether a container starts with a boilerplate subheading."""
        if node.end - node.index < 3 or node.tag in ("article", "main"):
            return False
        first_child, run = self._nodes[node.index + 1 : node.index + 3]
        is_subheading = first_child.tag in HEADING_TAGS and first_child.tag != "h1"
        return is_subheading and bool(_BOILERPLATE_HEADING.fullmatch(run.text))

    def _wraps_page(self, node: Node) -> bool:
        """Return whether a form or mislabelled element wraps the page and so is not boilerplate."""
        node_chars = self._plain[node.index]
        page_chars = self._plain[0]
        if node.index in self._above_main:
            return True
        if node.tag == "form" and node_chars == page_chars:
            return node.index in self._above_paragraph
        return (
            node.index in self._above_title
            and 2 * node_chars > page_chars
            and node.tag != "header"
        )


def _find_ancestors(nodes: list[Node], indices: list[int]) -> set[int]:
    ancestors = set()
    for index in indices:
        while (index := nodes[index].parent) >= 0 and index not in ancestors:
            ancestors.add(index)
    return ancestors


def _mark_subtrees(nodes: list[Node], root_indices: set[int]) -> list[bool]:
    marked = [False] * len(nodes)
    for node in nodes[1:]:
        marked[node.index] = marked[node.parent] or node.index in root_indices
    return marked


def _words(label: str) -> set[str]:
    return {word.lower() for word in _LABEL_WORD.findall(label)}


def _is_possible_wrapper(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS:
        return node.tag == "form"
    matched_words = _words(node.label) & _BOILERPLATE_WORDS
    return bool(matched_words) and matched_words <= _WRAPPER_WORDS


def _has_boilerplate_markup(node: Node, in_article: bool) -> bool:
    if node.tag in _BOILERPLATE_TAGS:
        return True
    is_header = node.tag == "header"
    for label in node.label.split():
        words = _words(label)
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS:
            return True
        is_header |= "header" in words and words <= _PAGE_HEADER_WORDS
    return is_header and not in_article
