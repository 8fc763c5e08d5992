"""Main content selection by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of links. Content tends to
consist of many dense siblings, so the subtree with the highest sum of child densities is selected.
The minimum density on the path from that subtree to the body is the threshold that other subtrees
must meet to also count as content.

Boilerplate identified from the markup counts as link text and is excluded from the output.
"""

import math
from collections import Counter
from collections.abc import Iterator

from dialworth.llm.html.furniture import find_boilerplate
from dialworth.llm.html.tree import HEADING_TAGS, TEXT_BLOCK_TAGS, TEXT_TAG, Node
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

# Minimum fraction of the highest density sum for another subtree to count as content.
MIN_SCORE_RATIO = 1 / 3


def extract_main_text(nodes: list[Node]) -> str:
    """Return the text runs of the main content in document order, separated by blank lines."""
    page = _ScoredPage(nodes)
    return "\n\n".join(
        text for region in page.content_regions() for text in page.texts(region)
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by the log of link rarity relative to the whole page."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    base = math.log(
        node.chars / non_link_chars * node.link_chars + expected_link_chars + math.e
    )
    link_rarity = node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    # A base below e would favor short nodes. This only occurs on pages with almost no links.
    return node.chars / n_tags * math.log(link_rarity + 1, max(base, math.e))


class _ScoredPage:
    """A page's nodes with counts aggregated per subtree, plus densities and density sums."""

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._furniture = find_boilerplate(nodes)
        for node in reversed(nodes[1:]):
            if self._furniture[node.index]:
                node.link_chars = node.chars
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.link_tags += node.link_tags

        self._density = [
            0.0 if is_boilerplate else composite_density(node, nodes[0])
            for node, is_boilerplate in zip(nodes, self._furniture, strict=True)
        ]
        self._sums = [0.0] * len(nodes)
        for node in nodes[1:]:
            self._sums[node.parent] += self._density[node.index]

    def content_regions(self) -> list[Node]:
        """Return the best subtree and any others that meet its threshold, in document order."""
        best = self._best()
        path = list(self._path_to_body(best))
        # Everything in an enclosing <article> is content; nothing outside an enclosing <main> is.
        if article := next((node for node in path if node.tag == "article"), None):
            return [article]
        scope = next((node for node in path if node.tag == "main"), path[-1])
        threshold = min(self._density[node.index] for node in path)
        min_score = MIN_SCORE_RATIO * self._sums[best.index]
        best_container = self._container(best)
        best_structure = self._build(best_container)

        regions, index = [], scope.index
        while index < scope.end:
            node = self._nodes[index]
            is_ancestor = index < best_container.index < node.end
            if node is best_container or _is_continuation(node, best_container):
                regions.append(node)
            elif self._density[index] >= threshold:
                is_candidate = not is_ancestor and self._sums[index] >= min_score
                if not is_candidate or self._build(node) != best_structure:
                    index += 1
                    continue
                regions.append(node)
            index = node.end
        return [*self._title_before(regions[0], scope), *regions]

    def texts(self, region: Node) -> Iterator[str]:
        """Yield the text runs of a subtree, skipping boilerplate and link lists."""
        index = region.index
        while index < region.end:
            node = self._nodes[index]
            is_prunable = node is not region or node.tag in TEXT_BLOCK_TAGS
            if self._furniture[index] or (is_prunable and self._is_link_list(node)):
                index = node.end
                continue
            if node.text:
                yield node.text
            index += 1

    def _best(self) -> Node:
        """Return the node with the highest density sum, unless an ``h1`` container scores close."""

        def sort_key(node: Node) -> tuple[float, int]:
            return self._sums[node.index], node.index

        best = max(self._nodes, key=sort_key)
        titles = (
            node
            for node in self._nodes
            if node.tag == "h1" and self._density[node.index]
        )
        title_container = max(map(self._container, titles), key=sort_key, default=best)
        if title_container.index <= best.index < title_container.end:
            return best
        min_score = MIN_SCORE_RATIO * self._sums[best.index]
        if self._build(best)[1] not in (*TEXT_BLOCK_TAGS, TEXT_TAG):
            # Sibling containers, such as comments, can outscore any article by count alone.
            min_score = min(min_score, 2 * max(self._sums[best.index + 1 : best.end]))
        return (
            title_container if self._sums[title_container.index] >= min_score else best
        )

    def _path_to_body(self, node: Node) -> Iterator[Node]:
        yield node
        while node.parent >= 0:
            node = self._nodes[node.parent]
            yield node

    def _container(self, node: Node) -> Node:
        """Return the nearest ancestor-or-self that is neither a text block nor a text run."""
        path = self._path_to_body(node)
        return next(
            ancestor
            for ancestor in path
            if ancestor.tag not in TEXT_BLOCK_TAGS and ancestor.tag != TEXT_TAG
        )

    def _build(self, node: Node) -> tuple[int, str | None]:
        """Return the node's depth and the child tag that contributes the most density.

        Sections of the same article share this structure.
        """
        density_by_tag, index = Counter(), node.index + 1
        while index < node.end:
            density_by_tag[self._nodes[index].tag] += self._density[index]
            index = self._nodes[index].end
        return node.depth, max(density_by_tag, key=density_by_tag.get, default=None)

    def _title_before(self, region: Node, scope: Node) -> list[Node]:
        """Return the title preceding the region, unless the region already starts with one."""
        first_run = next(
            (node for node in self._nodes[region.index : region.end] if node.text), None
        )
        if first_run and self._nodes[first_run.parent].tag != "h1":
            for node in reversed(self._nodes[scope.index : region.index]):
                is_title = node.tag == "h1" or (
                    node.tag in HEADING_TAGS and node.end == region.index
                )
                if (
                    is_title
                    and node.end <= region.index
                    and node.chars
                    and not node.link_chars
                ):
                    return [node]
        return []

    def _is_link_list(self, node: Node) -> bool:
        element = self._nodes[node.parent] if node.tag == TEXT_TAG else node
        if (
            node.link_tags < 2
            or 3 * node.link_chars < 2 * node.chars
            or element.tag in HEADING_TAGS
        ):
            return False
        subtree = self._nodes[node.index : node.end]
        runs = [run for run in subtree if run.text and not self._furniture[run.index]]
        link_chars = sum(run.link_chars for run in runs)
        chars = sum(run.chars for run in runs)
        return link_chars >= (0.9 if element.tag == "p" else 2 / 3) * chars


def _is_continuation(node: Node, best_container: Node) -> bool:
    """Return whether a node is a sibling section or text block that continues the main content."""
    if node.parent != best_container.parent:
        return False
    has_same_markup = (node.tag, node.label) == (
        best_container.tag,
        best_container.label,
    )
    is_section = has_same_markup and (bool(node.label) or node.tag == "section")
    return is_section or (node.tag in TEXT_BLOCK_TAGS and node.parent > 0)
