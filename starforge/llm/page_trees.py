"""Parse HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# HTML tag categories, and the id, class and role names that commonly indicate boilerplate.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset(["html", "head", "body"])
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Classes such as "has-sidebar" describe an element's contents rather than its role.
DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# As in a browser, unclosed markup extends to the end of the page. This avoids backtracking;
# the standard library's parser takes quadratic time on such pages.
MARKUP = re.compile(
    r"(?s)<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<[!?/][^>]*>?"
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

TEXT_NODE = "#text"
# Elements nested deeper than this share a node; their text is kept.
MAX_DEPTH = 100
# How specifically the page's semantic markup identifies an element as main content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    page: int
    place: int
    text: str
    linked_chars: int
    marking: int


class Node:
    """An element or a leaf of text blocks. Adjacent siblings with the same structure are merged."""

    def __init__(self, label: str, blocks: list[Block] | None = None):
        self.label, self.blocks = label, blocks or []
        self.children: list[Node] = []
        self.shape = hash(label)

    def adopt(self, child: "Node") -> None:
        if self.children and self.children[-1].shape == child.shape:
            for existing_leaf, new_leaf in zip(
                self.children[-1].leaves(), child.leaves(), strict=True
            ):
                existing_leaf.blocks += new_leaf.blocks
        else:
            self.children.append(child)
            self.shape = hash((self.shape, child.shape))

    def leaves(self) -> list["Node"]:
        return (
            [self]
            if self.blocks
            else [leaf for child in self.children for leaf in child.leaves()]
        )


class _OpenElement(NamedTuple):
    """An open element and the parser state inherited by its descendants."""

    tag: str
    block_tag: str
    node: Node
    depth: int
    furniture: frozenset
    hidden: bool
    linked: bool
    marking: int


def parse_page(page: int, html: str) -> "PageTree":
    """Parse a page into a tree with boilerplate removed.

    If the page does not mark its main content, apparent boilerplate that contains the headline
    and nearly all the prose is treated as a layout container and kept.
    """
    tree = PageTree(page, html)
    layout_names = {
        name for name in tree.around_headline if tree.prose[name] > 4 * tree.prose[None]
    }
    return (
        PageTree(page, html, layout_names)
        if layout_names and tree.marking == UNMARKED
        else tree
    )


class PageTree:
    """A parsed page whose ``root`` excludes hidden and boilerplate content.

    ``marking`` is the most specific main-content marker found. ``prose`` counts non-link
    characters by boilerplate name, with those outside boilerplate under the key ``None``.
    """

    def __init__(self, page: int, html: str, layout_names: Collection[str] = ()):
        self.root, self.marking = Node(""), UNMARKED
        self.prose = Counter()
        self.around_headline = set()
        self._layout = layout_names
        self._page = page
        self._places = 0
        self._parts = []
        self._linked_chars = 0
        self._stack = [
            _OpenElement("", "", self.root, 0, frozenset(), False, False, UNMARKED)
        ]
        self._open_tags = Counter()
        self._read(OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _read(self, html: str) -> None:
        pos = 0
        while markup := MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            is_end_tag, tag, attributes = markup.groups("")
            tag, pos = tag.lower(), markup.end()
            if is_end_tag:
                self._end(tag)
            elif attributes == "/" or attributes.endswith((" /", '"/', "'/")):
                self._start(tag, attributes)
                self._end(tag)
            elif tag in RAW_TEXT_ENDS:
                pos = RAW_TEXT_ENDS[tag].search(html, pos).start()
            elif tag:
                self._start(tag, attributes)
        self._text(html[pos:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (block_tag := self._stack[-1].block_tag) in {
                "p",
                *AUTO_CLOSE_RULES.get(tag, ()),
            }:
                self._end(block_tag)
            self._end_block()
        if tag == "br":
            self._text(" ")
        if tag not in VOID_TAGS and tag not in IMPLIED_TAGS:
            attr_matches = ATTRIBUTE.findall(attributes)
            self._push(
                tag, {name.lower(): "".join(value) for name, *value in attr_matches}
            )

    def _end(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not raw_text or element.hidden:
            return
        for name in element.furniture or [None]:
            self.prose[name] += len(raw_text.strip()) * (not element.linked)
        if not element.furniture:
            self._parts.append(text := unescape(raw_text))
            self._linked_chars += len(text.strip()) * element.linked

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        _, block_tag, node, depth, boilerplate, hidden, in_link, content_level = (
            self._stack[-1]
        )
        new_boilerplate, label = BOILERPLATE_TAGS & {tag}, tag
        if attrs:
            hints = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
            words = [
                word.lower()
                for word in NAME_TOKEN.findall(DESCRIPTIVE_CLASS.sub("", hints))
            ]
            if not BOILERPLATE_NAMES.isdisjoint(words):
                new_boilerplate |= {hints}
            label = ".".join([tag, *NAME_TOKEN.findall(attrs.get("class", ""))[:2]])
            hidden |= "hidden" in attrs or bool(
                HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        new_boilerplate = new_boilerplate.difference(self._layout)
        if tag == "h1":
            self.around_headline |= boilerplate - (BOILERPLATE_TAGS - {"form"})
        if tag == "main" or attrs.get("role") == "main":
            boilerplate, content_level = frozenset(), max(content_level, IN_MAIN)
        elif tag == "article" and boilerplate <= {"form"} and not new_boilerplate:
            boilerplate, content_level = frozenset(), IN_ARTICLE
        elif new_boilerplate and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            # Keep an article's header because it contains the headline.
            boilerplate |= {
                name
                for name in new_boilerplate
                if content_level != IN_ARTICLE or "header" not in name
            }
        if tag in BLOCK_TAGS and depth < MAX_DEPTH:
            node, depth = Node(label), depth + 1
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            block_tag = tag
            hidden = hidden or tag in NON_TEXT_TAGS
        self.marking = max(self.marking, content_level * (not hidden))
        in_link |= tag == "a" and "href" in attrs
        self._stack.append(
            _OpenElement(
                tag, block_tag, node, depth, boilerplate, hidden, in_link, content_level
            )
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if self._stack[-1].tag in BLOCK_TAGS:
            self._end_block()
        closed = self._stack.pop()
        self._open_tags[closed.tag] -= 1
        if closed.node is not self._stack[-1].node and closed.node.children:
            self._stack[-1].node.adopt(closed.node)
        return closed.tag

    def _end_block(self) -> None:
        element = self._stack[-1]
        if self._parts and not element.hidden:
            if text := " ".join("".join(self._parts).split()):
                self._places += 1
                block = Block(
                    self._page, self._places, text, self._linked_chars, element.marking
                )
                element.node.adopt(Node(TEXT_NODE, [block]))
            self._parts, self._linked_chars = [], 0
