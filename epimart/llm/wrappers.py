"""Wrapper induction: learn a site's template from its pages and extract their articles.

The wrapper is a tree of *slots*. Each page is aligned to it by simple tree matching (Yang, 1991),
and unmatched nodes are added as new slots. A slot whose text is identical on nearly all pages, or
on nearly all pages of one layout, is template. The remaining slots hold varying text, and the
article is the region that contains the most of it.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from epimart.llm.dom import PROSE, Node, extract_outline

# Text is template if it is identical on at least this fraction of the pages that fill its slot.
_AGREEMENT_THRESHOLD = 0.8
# Minimum number of agreeing pages. Higher inside a declared article, where lines repeat by chance.
_WITNESSES, _WITNESSES_IN_ARTICLE = 2, 3
# Score multiplier for text in a declared article when selecting the article region.
_DECLARED_WEIGHT = 20
# Smaller multiplier for text next to a title or in an element named with one of these words.
_HINTED_WEIGHT = 3
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A sibling with the same label is merged into the region if it has this fraction of its text.
_SIBLING_MIN_RATIO = 0.2
# Initial band width for aligning children, so that similar wide nodes match in linear time.
_BAND_WIDTH = 24
_PAIR_CACHE_SIZE = 1 << 16


@dataclass(eq=False)
class Slot:
    """A wrapper tree node, with counts of the texts observed in it across pages."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    pages: int = 0
    varying_chars: int = 0


# A matching's size and its child pairs, each as (left index, right index, child matching).
Matching = tuple[int, list[tuple[int, int, "Matching"]]]
_Siblings = Sequence[Slot | Node]
# The (label, child count) of every node of a tree, in document order.
_TreeSignature = tuple[tuple[str, int], ...]


def match_trees(slot: Slot | Node, node: Node) -> Matching:
    """Return the maximum matching of two trees that preserves labels, parents and sibling order."""
    if slot.label != node.label:
        return 0, []
    if max(len(slot.children), len(node.children)) > _BAND_WIDTH:
        return _match_with_widening_band(slot.children, node.children)
    return _match_in_band(slot.children, node.children, _BAND_WIDTH, match_trees)


def _match_with_widening_band(slots: _Siblings, nodes: _Siblings) -> Matching:
    """Run banded matching, widening the band until no out-of-band matching can be larger."""
    signatures = [list(map(_tree_signature, side)) for side in (slots, nodes)]
    # Trees with the same signature match identically, so use one representative per signature.
    representatives = dict(zip(signatures[0] + signatures[1], [*slots, *nodes]))
    left, right = (
        [representatives[signature] for signature in side] for side in signatures
    )
    upper_bounds = _pair_upper_bounds(*signatures)
    cached_match = lru_cache(_PAIR_CACHE_SIZE)(match_trees)
    band = _BAND_WIDTH
    while True:
        matching = _match_in_band(left, right, band, cached_match)
        # An out-of-band pair leaves more than `band` siblings unmatched on one side.
        max_pairs = max(len(slots) - band - 1, len(nodes) - band - 1, 0)
        if matching[0] >= 1 + sum(upper_bounds[:max_pairs]):
            return matching
        band = max(2 * band, abs(len(slots) - len(nodes)) + _BAND_WIDTH)


def _tree_signature(tree: Slot | Node) -> _TreeSignature:
    descendants = (entry for child in tree.children for entry in _tree_signature(child))
    return (tree.label, len(tree.children)), *descendants


def _pair_upper_bounds(
    left: list[_TreeSignature], right: list[_TreeSignature]
) -> list[int]:
    """Return sizes whose first n sum to an upper bound on the matching size of any n tree pairs."""
    sizes_by_label = defaultdict(lambda: ([], []))
    for side, signatures in enumerate((left, right)):
        for signature in sorted(signatures, key=len, reverse=True):
            label, _ = signature[0]
            sizes_by_label[label][side].append(len(signature))
    return sorted(
        (min(pair) for sides in sizes_by_label.values() for pair in zip(*sides)),
        reverse=True,
    )


def _match_in_band(
    slots: _Siblings, nodes: _Siblings, band: int, match_fn: Callable[..., Matching]
) -> Matching:
    """Return the maximum matching of two parents, pairing children at most `band` indices apart."""
    # best[j] holds the size and linked list of pairs for the slots so far and the first j nodes.
    best = [(0, None)] * (len(nodes) + 1)
    end = 0
    for i, child in enumerate(slots[: len(nodes) + band]):
        start = max(0, i - band)
        end = min(len(nodes), i + band + 1)
        diagonal = best[start]
        for j in range(start, end):
            above = best[j + 1]
            best[j + 1] = best[j] if best[j][0] > above[0] else above
            if child.label == nodes[j].label:
                child_matching = match_fn(child, nodes[j])
                if diagonal[0] + child_matching[0] > best[j + 1][0]:
                    best[j + 1] = diagonal[0] + child_matching[0], (
                        (i, j, child_matching),
                        diagonal[1],
                    )
            diagonal = above
    pairs, (size, traceback) = [], best[end]
    while traceback:
        pair, traceback = traceback
        pairs.append(pair)
    return size + 1, pairs[::-1]


def extract_articles(pages: list[Node]) -> list[str]:
    """Extract each page's article using a wrapper induced from the deduplicated pages."""
    keys = [
        tuple((n.label, len(n.children), *n.blocks) for n in page.walk())
        for page in pages
    ]
    unique_pages = dict(zip(keys, pages))
    wrapper = _Wrapper(list(unique_pages.values()))
    articles = {key: wrapper.article(page) for key, page in unique_pages.items()}
    return [articles[key] for key in keys]


class _Wrapper:
    def __init__(self, pages: list[Node]) -> None:
        self._slot_of: dict[Node, Slot] = {}
        self._parent_of: dict[Node, Node] = {}
        self._declared: set[Node] = set()
        root = Slot("")
        for page in pages:
            self._absorb(root, page, match_trees(root, page))
        self._template = {
            leaf for page in pages for leaf in self._constant_leaves(page)
        }
        pages_by_layout = defaultdict(list)
        for page in pages:
            pages_by_layout[extract_outline(page)].append(page)
        for layout_pages in pages_by_layout.values():
            if (
                layout_template := set(self._constant_in_layout(layout_pages))
                - self._template
            ):
                self._template |= layout_template
                self._set_apart(layout_pages)
        self._varying_chars = {
            node: self._own_varying_chars(node) for node in self._slot_of
        }
        for node, slot in self._slot_of.items():
            slot.varying_chars += self._varying_chars[node]

    def article(self, page: Node) -> str:
        """Return the non-template text of the page's main content region."""
        candidates = [node for node in page.walk() if self._varying_chars[node]]
        if not candidates:
            return ""
        region = self._region(max(candidates, key=self._weight))
        leaves = (
            leaf
            for node in region
            for leaf in node.walk()
            if leaf not in self._template
        )
        return " ".join(block for leaf in leaves for block in leaf.blocks)

    def _absorb(self, slot: Slot, node: Node, matching: Matching) -> None:
        """Merge a node into its slot, inserting new slots in order for its unmatched children."""
        self._slot_of[node] = slot
        slot.pages += 1
        if node.is_article or self._parent_of.get(node) in self._declared:
            self._declared.add(node)
        if node.tag == PROSE:
            slot.texts[tuple(node.blocks)] += 1
        matches = {j: (i, child_matching) for i, j, child_matching in matching[1]}
        merged, next_idx = [], 0
        for j, child in enumerate(node.children):
            i, child_matching = matches.get(j, (None, (0, [])))
            if i is None:
                merged.append(Slot(child.label))
            else:
                merged += slot.children[next_idx : i + 1]
                next_idx = i + 1
            self._parent_of[child] = node
            self._absorb(merged[-1], child, child_matching)
        slot.children = merged + slot.children[next_idx:]

    def _constant_leaves(self, page: Node) -> list[Node]:
        """Return the page's template leaves.

        A fully constant declared article means the pages are duplicates, so it is not template.
        """
        leaves = [node for node in page.walk() if node.tag == PROSE]
        constant = [leaf for leaf in leaves if self._is_constant(leaf)]
        declared = [leaf for leaf in leaves if leaf in self._declared]
        if declared and all(map(self._is_constant, declared)):
            return [leaf for leaf in constant if leaf not in self._declared]
        return constant

    def _constant_in_layout(self, pages: list[Node]) -> list[Node]:
        """Return one layout's template leaves, which other layouts may outnumber in shared slots.

        Pages with identical headings count once, so that duplicates of an article are not treated
        as template. Declared articles are skipped, as they are only evaluated across all pages.
        """
        headings_by_slot = defaultdict(set)
        headings_by_text = defaultdict(set)
        leaves = []
        for page in pages:
            prose = [node for node in page.walk() if node.tag == PROSE]
            headings = "\n".join(leaf.blocks[0] for leaf in prose if leaf.heading_chars)
            for leaf in prose:
                if leaf not in self._declared:
                    slot, text = self._slot_of[leaf], tuple(leaf.blocks)
                    headings_by_slot[slot].add(headings)
                    headings_by_text[slot, text].add(headings)
                    leaves.append((leaf, slot, text))
        return [
            leaf
            for leaf, slot, text in leaves
            if len(headings_by_text[slot, text])
            >= max(_WITNESSES, _AGREEMENT_THRESHOLD * len(headings_by_slot[slot]))
        ]

    def _set_apart(self, pages: list[Node]) -> None:
        """Move pages to separate slots, so other layouts do not affect their region selection."""
        layout_slots = {}
        for node in (node for page in pages for node in page.walk()):
            shared_slot = self._slot_of[node]
            shared_slot.pages -= 1
            self._slot_of[node] = layout_slots.setdefault(
                shared_slot, Slot(shared_slot.label)
            )
            self._slot_of[node].pages += 1

    def _is_constant(self, leaf: Node) -> bool:
        slot = self._slot_of[leaf]
        min_pages = _WITNESSES_IN_ARTICLE if leaf in self._declared else _WITNESSES
        return slot.texts[tuple(leaf.blocks)] >= max(
            min_pages, _AGREEMENT_THRESHOLD * slot.pages
        )

    def _own_varying_chars(self, node: Node) -> int:
        """Count the non-template characters directly in a node or in its child paragraphs.

        Below the page root, repeated single-block elements with the same label also count as
        paragraphs. Link text is only counted inside a declared article.
        """
        label_counts = Counter(
            child.label for child in node.children if _is_single_block(child)
        )

        def is_paragraph(child: Node) -> bool:
            is_repeated = (
                node in self._parent_of
                and _is_single_block(child)
                and label_counts[child.label] > 1
            )
            return child.tag == "p" or is_repeated

        varying_leaves = [
            leaf
            for child in node.children
            for leaf in (child.children if is_paragraph(child) else [child])
            if leaf.tag == PROSE and leaf not in self._template
        ]
        include_links = node in self._declared
        return sum(
            leaf.chars - (0 if include_links else leaf.link_chars)
            for leaf in varying_leaves
        )

    def _weight(self, node: Node) -> float:
        """Score a node by its slot's mean varying text, so long articles help locate short ones."""
        slot = self._slot_of[node]
        is_hinted = node.words & _CONTENT_WORDS or any(
            child.titles
            and child not in self._template
            and (child.blocks or _is_heading(child))
            for child in node.children
        )
        multiplier = _DECLARED_WEIGHT if node in self._declared else 1
        return (
            slot.varying_chars
            / slot.pages
            * multiplier
            * (_HINTED_WEIGHT if is_hinted else 1)
        )

    def _region(self, top_node: Node) -> list[Node]:
        """Return the enclosing `article`, else `top_node` with similar siblings, title and lead."""
        ancestors = [top_node]
        while ancestors[-1] in self._parent_of:
            ancestors.append(self._parent_of[ancestors[-1]])
        if article := next((node for node in ancestors if node.tag == "article"), None):
            return [article]
        if len(ancestors) == 1:
            return [
                node
                for node in top_node.children
                if node.tag != "div" or _is_heading(node)
            ]

        siblings = ancestors[1].children
        selected = {
            node
            for node in siblings
            if node is top_node or self._continues(top_node, node)
        }
        if not top_node.titles:
            end = max(i for i, node in enumerate(siblings) if node in selected)
            selected.update(filter(_is_heading, siblings[:end]))
            if any(node.titles and node.blocks for node in siblings[:end]):
                selected.update(
                    node for node in siblings if node.tag in (PROSE, "p", "table")
                )
        region = [node for node in siblings if node in selected]
        if len(ancestors) > 2 and not any(node.titles for node in region):
            parent_siblings = ancestors[2].children
            preceding = parent_siblings[: parent_siblings.index(ancestors[1])]
            region = [node for node in preceding if node.titles and _is_heading(node)][
                -1:
            ] + region
        return region

    def _continues(self, top_node: Node, node: Node) -> bool:
        """Return whether a sibling is another section of the same article."""
        if node.label != top_node.label or (
            top_node.titles and node.label in ("div", "td")
        ):
            return False
        min_chars = (
            0 if node.tag in ("section", "p") else _SIBLING_MIN_RATIO * top_node.chars
        )
        return self._varying_chars[node] > min_chars


def _is_heading(node: Node) -> bool:
    return node.heading_chars == node.chars


def _is_single_block(node: Node) -> bool:
    return (
        node.tag == "div"
        and len(node.children) == 1
        and len(node.children[0].blocks) == 1
    )
