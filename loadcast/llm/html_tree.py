"""Parse a web page into a tree of block elements with text leaves, and compute node features.

Parsing is lenient: unclosed and unmatched tags are resolved much as a browser would. Only
non-visible content is dropped here. Separating the article from boilerplate is left to the model.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
}

# Keywords in tags, roles, IDs and class names that commonly indicate an element's purpose.
_HINT_WORDS = {
    "article": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toc",
    "header": "banner head header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "social": "share sharing social tags",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
_HINTS = {word: hint for hint, words in _HINT_WORDS.items() for word in words.split()}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# These are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_SENTENCE_ENDS = tuple('.!?"”…。')


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``tag`` is ``TEXT``. Counts cover the whole subtree."""

    tag: str
    parent: int
    depth: int
    hints: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    controls: int = 0
    features: list[str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds the node list in document order, so every parent precedes its children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1, 0)]
        # Stack of open elements: (tag, index of its own or enclosing node, whether it is hidden).
        self._open = [("body", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in _VOID_TAGS:
            self._handle_void(tag)
            return
        if tag in _BLOCK_TAGS:
            self._close(
                ("p",), ("td", "th", "button", "noscript", "template", "object")
            )
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        _, parent, is_hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_block()
            depth = self.nodes[parent].depth + 1
            self.nodes.append(Node(tag, parent, depth, _extract_hints(tag, attributes)))
            parent = len(self.nodes) - 1
        self.nodes[parent].controls += tag in ("button", "select", "textarea")
        self._places[tag].append(len(self._open))
        self._open.append((tag, parent, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        elif stack_indices := self._places[tag]:
            _, node_idx, is_hidden = self._open[stack_indices[-1]]
            if node_idx == self._open[-1][1]:
                self._close((tag,))
            else:
                # Closing an inline element does not close the blocks opened inside it.
                self._open[stack_indices.pop()] = ("", node_idx, is_hidden)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._follows_break &= data.isspace()
            if self._places["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class raises an error."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            depth = self.nodes[parent].depth + 1
            self.nodes.append(
                Node(TEXT, parent, depth, frozenset(), text, len(text), link_chars, 1)
            )
        self._parts, self._link_chars = [], 0

    def _handle_void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace, and end the block on two in a row or an ``<hr>``."""
        _, node_idx, is_hidden = self._open[-1]
        self.nodes[node_idx].controls += tag == "input"
        if not is_hidden and tag in ("br", "hr"):
            if tag == "hr" or self._follows_break:
                self.end_block()
            self._parts.append(" ")
            self._follows_break = True

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _close(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...] = ()
    ) -> None:
        """Close the innermost in-scope element matching ``tags``, and its open descendants."""
        stack_idx = self._innermost(tags)
        if not stack_idx or stack_idx < self._innermost(boundary_tags):
            return
        if self._open[stack_idx - 1][1] != self._open[-1][1]:
            self.end_block()
        while len(self._open) > stack_idx:
            if tag := self._open.pop()[0]:
                self._places[tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_hints(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract semantic hints from an element's tag, class, ID and role.

    Any other hint overrides ``article``, as in ``comment-content`` or ``related-post``.
    """
    names = " ".join(
        [tag, *(attributes.get(key, "") for key in ("class", "id", "role"))]
    )
    hints = {_HINTS.get(word.lower()) for word in _NAME_WORD.findall(names)} - {None}
    return frozenset(hints - {"article"} or hints)


def parse_page(html: str) -> list[Node]:
    """Return the nodes that contain text, with their features, in document order (root first)."""
    builder = _TreeBuilder()
    html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    # The suffix closes any unterminated comment or tag, and otherwise parses as a comment.
    builder.feed(html.removeprefix("\ufeff") + "<!--'\"-->")
    builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.controls += node.controls
    index_map, retained_nodes = {-1: -1}, []
    for idx, node in enumerate(nodes):
        if node.chars or not idx:
            index_map[idx], node.parent = len(retained_nodes), index_map[node.parent]
            retained_nodes.append(node)
    _add_node_features(retained_nodes)
    return retained_nodes


def _get_ancestor_path(nodes: list[Node], idx: int) -> list[int]:
    path = []
    while idx >= 0:
        path.append(idx)
        idx = nodes[idx].parent
    return path


def _propagate_hints(nodes: list[Node]) -> list[frozenset[str]]:
    """Return each node's own and inherited hints. Page-level wrappers only pass on ``article``."""
    contains_article = [
        node.tag == "main" or (node.tag == "h1" and not node.link_chars)
        for node in nodes
    ]
    for idx in range(len(nodes) - 1, 0, -1):
        contains_article[nodes[idx].parent] |= contains_article[idx]
    context_hints = [frozenset()]
    for idx, node in enumerate(nodes[1:], 1):
        is_wrapper = (
            contains_article[idx]
            and node.blocks > 1
            and node.tag not in ("header", "nav", "aside", "footer")
            and not node.hints & {"header", "menu"}
        )
        node_hints = node.hints & {"article"} if is_wrapper else node.hints
        context_hints.append(context_hints[node.parent] | node_hints)
    return context_hints


def _find_landmarks(
    nodes: list[Node], context_hints: list[frozenset[str]]
) -> tuple[int, int, int]:
    """Find the likely headline, the element with the most direct prose, and the headline's section.

    The section is the lowest common ancestor of the headline and the first prose block after it.
    """
    prose_chars = defaultdict(float)
    for idx, node in enumerate(nodes):
        if node.tag == TEXT and context_hints[idx] <= {"article"}:
            parent = nodes[node.parent]
            is_paragraph = (
                parent.blocks == 1 and parent.parent >= 0 and not parent.hints
            )
            prose_chars[parent.parent if is_paragraph else node.parent] += (
                node.chars - node.link_chars
            )
    densest = max(prose_chars, key=prose_chars.get, default=0)

    headings = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag in ("h1", "h2")
        and context_hints[idx] in (set(), {"article"}, {"article", "header"})
    ]
    headline = min(
        headings, key=lambda i: (nodes[i].link_chars > 0, nodes[i].tag), default=0
    )
    if not headline:
        return 0, densest, densest
    for idx in range(headline + 2, len(nodes)):
        node = nodes[idx]
        is_prose = node.tag == TEXT and 2 * node.link_chars < node.chars
        if is_prose and context_hints[idx] <= context_hints[headline] | {"article"}:
            ancestors = set(_get_ancestor_path(nodes, headline))
            return (
                headline,
                densest,
                next(i for i in _get_ancestor_path(nodes, idx) if i in ancestors),
            )
    return headline, densest, nodes[headline].parent


def _add_node_features(nodes: list[Node]) -> None:
    context_hints = _propagate_hints(nodes)
    headline, densest, section = _find_landmarks(nodes, context_hints)
    relations = []
    for landmark in (headline, densest, section):
        relation = dict.fromkeys(_get_ancestor_path(nodes, landmark), "above") | {
            landmark: "within"
        }
        for idx, node in enumerate(nodes):
            if idx not in relation:
                direction = "before" if idx < landmark else "after"
                relation[idx] = (
                    "within" if relation[node.parent] == "within" else direction
                )
        relations.append(relation if landmark else dict.fromkeys(relation, "none"))

    page_chars = max(nodes[0].chars, 1)
    for idx, node in enumerate(nodes):
        is_text = node.tag == TEXT
        node_type = "text" if is_text else "single" if node.blocks == 1 else "group"
        to_headline, to_densest, to_section = (relation[idx] for relation in relations)
        link_density_bucket = bisect(
            (0.01, 0.3, 0.7), node.link_chars / max(node.chars, 1)
        )
        has_article_hint = "article" in context_hints[idx]
        node.features = [
            (
                f"tag:{nodes[node.parent].tag}>text"
                if is_text
                else f"tag:{node.tag}:{node_type}"
            ),
            f"size:{node_type}:{bisect((20, 80, 300, 1200), node.chars)}",
            f"share:{node_type}:{bisect((0.05, 0.25, 0.6, 0.999), node.chars / page_chars)}",
            f"links:{node_type}:{link_density_bucket}",
            f"headline:{to_headline}:{has_article_hint}",
            f"prose:{to_densest}:{to_section}",
            *(f"is:{hint}" for hint in sorted(node.hints & context_hints[idx])),
            *(f"in:{hint}" for hint in sorted(context_hints[idx])),
        ]
        if context_hints[idx] - {"article", "header"}:
            node.features.append("in:furniture")
        if node.controls:
            node.features.append(f"controls:{to_densest == 'above'}")
        if is_text:
            node.features.append(f"sentence:{node.text.endswith(_SENTENCE_ENDS)}")
