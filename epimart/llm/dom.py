"""Parse an HTML page into a tree of blocks, removing boilerplate identified by its markup.

Block-level layout elements become nodes. Inline markup is flattened to text, and consecutive plain
paragraphs, headings and lists are merged into one *prose* leaf, so that the tree structure does not
depend on article length. Unclosed and unmatched tags are handled much as a browser would.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

PROSE = "#prose"

# Text in more deeply nested elements is attached to an ancestor, which bounds recursion depth.
_MAX_DEPTH = 128

# Categories of HTML elements and ARIA roles.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption hgroup hr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body caption center details dialog div fieldset footer form header
    html main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_CONTAINER_TAGS = _BLOCK_TAGS - {"p"}
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Class and id keywords that indicate comment or related-content listings, and boilerplate in general.
_LISTING_WORDS = set("comment comments disqus replies related recommended".split())
_BOILERPLATE_WORDS = _LISTING_WORDS | set(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    consent cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)

# A start tag implicitly closes an open element in the first set, unless one in the second intervenes.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `tag-social` and `x7ad9` do not indicate an element's role in the page.
_IGNORED_NAME_PATTERN = re.compile(r"(?:tag|category|author|has|with|no)[-_]")
_GENERATED_NAME_PATTERN = re.compile(r"(?<!\S)\S*\d[a-zA-Z]\S*")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An element with its children, or a prose leaf with its blocks of text.

    Nodes with the same `label` (tag, id and classes, without serial numbers) may be aligned. `words`
    holds the words in the element's id and classes. The counts cover the whole subtree.
    """

    tag: str
    label: str
    is_article: bool = False
    words: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    links: int = 0
    titles: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def adopt(self, child: "Node") -> None:
        """Append a child, merging consecutive prose leaves."""
        self._count(child)
        if child.tag == PROSE and self.children and self.children[-1].tag == PROSE:
            self.children[-1].blocks += child.blocks
            self.children[-1]._count(child)
        else:
            self.children.append(child)

    def _count(self, other: "Node") -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.heading_chars += other.heading_chars
        self.links += other.links
        self.titles += other.titles


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace."""
    # HTMLParser may raise on oversized character references and on `<![`. Browsers treat these as
    # an invalid character and a comment, respectively.
    sanitized = _OVERSIZED_CHAR_REF_PATTERN.sub("&#0", html).replace("<![", "<!-[")
    builder = _TreeBuilder()
    builder.feed(sanitized.removeprefix("\N{BYTE ORDER MARK}"))
    return builder.finish()


def extract_outline(page: Node) -> str:
    """Return a signature of the page's top-level structure, ignoring text and element repetition.

    It consists of the elements that wrap the whole page and the distinct labels in the next two levels.
    """

    def get_layout_children(node: Node) -> list[Node]:
        return [
            child
            for child in node.children
            if child.tag != PROSE and child.tag not in _PROSE_TAGS
        ]

    wrappers = []
    while len(page.children) == 1 and get_layout_children(page):
        (page,) = page.children
        wrappers.append(page.label)
    signatures = {
        (child.label, *sorted({inner.label for inner in get_layout_children(child)}))
        for child in get_layout_children(page)
    }
    return " > ".join([*wrappers, "; ".join(map(", ".join, sorted(signatures)))])


@dataclass
class _OpenElement:
    """An open element. Its text goes to `node`, which is its own if `owns` is set, else an ancestor's."""

    tag: str
    node: Node
    owns: bool = False
    hidden: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self._stack = [_OpenElement("", Node("", ""))]
        self._open, self._depth = Counter(), 0
        self._pieces: list[str] = []
        self._run = Node(PROSE, PROSE)

    def finish(self) -> Node:
        ends_inside_tag = re.match("<[a-zA-Z/!?]", self.rawdata)
        if not ends_inside_tag:
            self.close()
        self._close_down_to(1)
        self._end_block()
        return self._stack[0].node

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking, which this parser does not use."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, {"button", "object", "template", "noscript"})
            self._end_block()
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._stack.append(
                self._opened(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1
            self._run.links += tag == "a" and not self._stack[-1].hidden

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self._close_nearest(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, set())
            self._end_block()
        else:
            self._close_nearest(
                {tag}, set() if tag in _BOILERPLATE_TAGS else _CONTAINER_TAGS
            )

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._open["a"]:
                self._run.link_chars += len(" ".join(data.split()))

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        parent = self._stack[-1]
        role = attributes.get("role")
        if parent.hidden:
            return _OpenElement(
                tag, parent.node, hidden=True, in_article=parent.in_article
            )
        label, words = _get_label_and_words(
            tag, attributes.get("id", ""), attributes.get("class", "")
        )
        hidden = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            or (
                tag not in _BLOCK_TAGS
                and not self._open["pre"]
                and bool(words & _BOILERPLATE_WORDS)
            )
        )
        if hidden or tag not in _BLOCK_TAGS or self._depth >= _MAX_DEPTH:
            return _OpenElement(
                tag, parent.node, hidden=hidden, in_article=parent.in_article
            )
        semantic_hints = tag, role, attributes.get("itemprop")
        is_article = not {"article", "main", "articleBody"}.isdisjoint(semantic_hints)
        self._depth += 1
        node = Node(tag, label, is_article, words)
        return _OpenElement(
            tag, node, owns=True, in_article=is_article or parent.in_article
        )

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if not any(map(self._open.get, tags)):
            return
        for depth in reversed(range(len(self._stack))):
            if self._stack[depth].tag in tags:
                self._close_down_to(depth)
                return
            if self._stack[depth].tag in boundary_tags:
                return

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.owns:
                self._depth -= 1
                for node in _prune_element(element):
                    self._stack[-1].node.adopt(node)

    def _end_block(self) -> None:
        if self._stack[-1].hidden or not self._pieces:
            return
        leaf = self._run
        text = " ".join("".join(self._pieces).split())
        self._run, self._pieces = Node(PROSE, PROSE), []
        if text:
            leaf.blocks, leaf.chars, leaf.titles = [text], len(text), self._open["h1"]
            leaf.heading_chars = len(text) * any(map(self._open.get, _HEADING_TAGS))
            self._stack[-1].node.adopt(leaf)


@lru_cache(4096)
def _get_label_and_words(
    tag: str, id_: str, classes: str
) -> tuple[str, frozenset[str]]:
    """Return an element's label and the words in its id and classes."""
    names = f"{id_} {classes}".split()
    relevant_names = " ".join(
        name for name in names if not _IGNORED_NAME_PATTERN.match(name)
    )
    words = frozenset(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", relevant_names)),
        )
    )
    return f"{tag} {_SERIAL_NUMBER_PATTERN.sub('', relevant_names)}".strip(), words


def _prune_element(element: _OpenElement) -> list[Node]:
    """Return the nodes to attach to an element's parent: none, its headings, its children or itself."""
    node, words = element.node, element.node.words
    if not node.chars or words & _LISTING_WORDS:
        return []
    if node.tag == "header" or "header" in words:
        is_article_header = element.in_article or words & {"article", "entry", "post"}
        headings = (
            descendant
            for descendant in node.walk()
            if descendant.tag == PROSE and descendant.heading_chars
        )
        return list(headings) if is_article_header else []
    if node.tag == "form" or words & _BOILERPLATE_WORDS:
        # Some sites wrap the whole page in a form, or in a layout that is named after its sidebar.
        has_main_content = (
            node.titles and node.chars - node.link_chars > 8 * node.heading_chars
        )
        return (
            [node]
            if has_main_content
            or any(descendant.is_article for descendant in node.walk())
            else []
        )
    is_menu = node.links > 2 and node.link_chars > 0.8 * (node.chars - 3 * node.links)
    if is_menu and node.tag != "p" and not node.is_article and not node.titles:
        return []
    return node.children if node.tag in _PROSE_TAGS and not words else [node]
