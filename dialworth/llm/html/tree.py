"""Parse HTML into a flat list of nodes, tolerating common kinds of malformed markup.

Block elements and the text runs between them become nodes. Inline elements only contribute to the
counts of their run. Nodes are stored in pre-order, so a subtree is a contiguous slice of the list
and no recursion is needed, regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from dialworth.session import register_module_by_value

register_module_by_value(__name__)


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


TEXT_TAG = "#text"
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
# Elements that form part of an article, as opposed to containers that may hold an entire one.
TEXT_BLOCK_TAGS = HEADING_TAGS | _tag_set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption hgroup summary"
    " table caption thead tbody tfoot tr th"
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _tag_set(
    "div section article main center details td nav aside header footer form fieldset legend"
    " menu dialog"
)
# Void elements have no content; ignored elements have content that is not rendered as text.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _tag_set(
    "title script style noscript template iframe object svg canvas audio video"
    " select textarea button datalist"
)
# Start tag -> (elements it implicitly closes, scope boundaries that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or a text run. Its subtree is ``nodes[index:end]``.

    ``label`` holds an element's class, id, role and itemprop. The parser only populates counts for
    text runs.
    """

    tag: str
    index: int
    parent: int
    end: int = 0
    label: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    depth: int = 0


@dataclass(slots=True)
class _TextRun:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    ends_in_break: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first is the body, even if the tag is absent."""
    # Python's parser raises on malformed "<![" sections and overlong character references, which
    # browsers treat as a comment and an invalid character respectively.
    sanitized = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! ["))
    builder = _TreeBuilder()
    builder.feed(sanitized.removeprefix("\ufeff"))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, -1)]
        self._path = [self.nodes[0]]
        self._depths = defaultdict(list)
        self._run = _TextRun()
        self._in_link = False
        self._unseen_tag = ""
        self._opened_unseen = defaultdict(int)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self._unseen_tag:
            self._opened_unseen[tag] += 1
        elif tag in ("html", "head", "body"):
            return
        elif tag in _VOID_TAGS:
            self._add_void(tag)
        elif tag in _IGNORED_TAGS or (
            tag not in _BLOCK_TAGS and _is_hidden(attributes)
        ):
            self._unseen_tag, self._opened_unseen = tag, defaultdict(int)
        elif tag in _BLOCK_TAGS:
            self._open(tag, attributes)
        else:
            self._run.tags += 1
            if tag == "a":
                self._in_link = "href" in attributes
                self._run.link_tags += self._in_link

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag:
            if self._opened_unseen[tag]:
                self._opened_unseen[tag] -= 1
                return
            if tag == self._unseen_tag or self._depths[tag]:
                self._unseen_tag = ""
        if tag == "a":
            self._in_link = False
        elif self._depths[tag]:
            self._close_from(self._depths[tag][-1])
        elif tag in _BLOCK_TAGS:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._unseen_tag:
            return
        self._run.parts.append(data)
        if not data.isspace():
            self._run.ends_in_break = False
            if self._in_link:
                self._run.link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._close_from(1)
        self.nodes[0].end = len(self.nodes)

    def _add_void(self, tag: str) -> None:
        """Handle a void element. One ``br`` is whitespace; two in a row or an ``hr`` end the run."""
        if tag == "hr" or (tag == "br" and self._run.ends_in_break):
            self._end_run()
        elif tag == "br":
            self._run.parts.append(" ")
            self._run.ends_in_break = True
        else:
            self._run.tags += 1

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_run()
        if self._path[-1].tag == "p" or (
            self._path[-1].tag in HEADING_TAGS and tag in TEXT_BLOCK_TAGS
        ):
            self._close_from(len(self._path) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        node = Node(tag, len(self.nodes), self._path[-1].index, depth=len(self._path))
        if attributes:
            labels = [
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            ]
            node.label = (
                "hidden" if _is_hidden(attributes) else " ".join(labels).strip()
            )
        self.nodes.append(node)
        self._depths[tag].append(len(self._path))
        self._path.append(node)

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        if self._run.link_tags:
            self._in_link = False
        self._end_run()
        while len(self._path) > depth:
            node = self._path.pop()
            node.end = len(self.nodes)
            self._depths[node.tag].pop()

    def _end_run(self) -> None:
        run = self._run
        if not run.parts and not run.tags:
            return
        self._run = _TextRun()
        text = " ".join("".join(run.parts).split())
        index = len(self.nodes)
        if text or run.link_tags:
            counts = len(text), min(run.link_chars, len(text)), run.tags, run.link_tags
            self.nodes.append(
                Node(
                    TEXT_TAG, index, self._path[-1].index, index + 1, "", text, *counts
                )
            )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(
            "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
    )
