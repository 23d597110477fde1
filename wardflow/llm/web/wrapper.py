"""Wrapper induction: infer a site's template from a sample of its pages and use it to extract their articles.

Pages are merged into one tree of slots by simple tree matching (Yang, "Identifying syntactic differences
between two programs", 1991), and unmatched nodes are inserted (Zhai and Liu, "Web data extraction based on
partial tree alignment", 2005). Text that appears in the same slot on nearly all pages is template text. The
article is the region where variable text is concentrated. Ads, menus and comments also vary, so they are
identified by their position outside that region, their link density and their markup.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, zip_longest

from wardflow.llm.web.dom import Block, Element, parse

# Minimum fraction and minimum number of a slot's pages that must contain a block for it to be template text.
_TEMPLATE_SHARE = 0.9
_TEMPLATE_PAGES = 3
# Weight of template text when locating the article. It is small enough to matter only if all pages are near-identical.
_TEMPLATE_WEIGHT = 0.01
_ARTICLE_SHARE = 2 / 3
_MENU_LINK_SHARE = 0.7
# Long sibling sequences are aligned in batches of this size to keep the runtime linear in their length.
_ALIGNMENT_BATCH_SIZE = 48


class Slot:
    """A wrapper node and the text blocks aligned to it. Its metrics are cached, so add all pages before reading."""

    def __init__(self, label: tuple[str, ...]):
        self.label = label
        self.children: list[Slot] = []
        self.leaves: set[str] = set()
        self.pages = 0
        self.pages_with: Counter[Block] = Counter()

    def is_template(self, block: Block) -> bool:
        return self.pages_with[block] >= max(
            _TEMPLATE_PAGES, _TEMPLATE_SHARE * self.pages
        )

    @cached_property
    def template_chars(self) -> float:
        """The mean number of template characters per page, excluding link text."""
        return self._mean_chars(template=True)

    @cached_property
    def varying_chars(self) -> float:
        return self._mean_chars(template=False)

    @cached_property
    def is_menu(self) -> bool:
        link_chars = sum(block.link_chars for block in self.pages_with)
        return link_chars > _MENU_LINK_SHARE * sum(
            len(block.text) for block in self.pages_with
        )

    def _mean_chars(self, template: bool) -> float:
        blocks = (
            block for block in self.pages_with if self.is_template(block) == template
        )
        return (
            sum(
                (len(block.text) - block.link_chars) * self.pages_with[block]
                for block in blocks
            )
            / self.pages
        )


class Wrapper:
    """A site template: the tree of slots built by aligning the elements of the given pages."""

    def __init__(self, pages: Sequence[Element]):
        self._root = Slot(("html",))
        self._slots: dict[Element, Slot] = {}
        for page in pages:
            self._absorb(self._root, [page])

    def article(self, page: Element) -> str:
        """Return the article's text blocks joined by spaces. `page` must be one the wrapper was built from."""
        region = page
        while region.tag != "article" and (subregion := self._narrowed(region)):
            region = subregion
        slots = self._slots_in(region)
        # If most of the region is constant, the pages are duplicates of one article and give no evidence of a template.
        is_duplicate = sum(slot.template_chars for slot in slots) > sum(
            slot.varying_chars for slot in slots
        )
        return " ".join(self._content(region, is_duplicate))

    def _absorb(self, slot: Slot, elements: list[Element]) -> None:
        """Merge same-shaped elements from one page into `slot`, recursively aligning their children."""
        slot.pages += 1
        slot.leaves |= elements[0].leaves
        slot.pages_with.update(
            {block for element in elements for block in element.blocks}
        )
        self._slots.update(dict.fromkeys(elements, slot))
        runs = [
            [child for run in column for child in run]
            for column in zip(*(element.runs for element in elements))
        ]
        aligned = [
            pair
            for batch in _batch_for_alignment(slot.children, runs)
            for pair in _align_slots(*batch)
        ]
        slot.children = [child or Slot(run[0].label) for child, run in aligned]
        for child, (_, run) in zip(slot.children, aligned):
            if run:
                self._absorb(child, run)

    def _narrowed(self, region: Element) -> Element | None:
        """Return the single child that contains the article, or None if there is no such child."""
        children = [child for child in region.children if not child.is_furniture]
        tagged = [
            child
            for child in children
            if any(
                node.tag in ("article", "main")
                for node in _iter_content_elements(child)
            )
        ]
        best = max(tagged or children, key=self._weight, default=None)
        if (
            best is None
            or sum(self._slots[child] is self._slots[best] for child in children) > 1
        ):
            return None
        if tagged:
            return (
                best
                if self._weight(best) >= _ARTICLE_SHARE * sum(map(self._weight, tagged))
                else None
            )
        keeps_title = self._has_title(best) or not self._has_title(region)
        return (
            best
            if keeps_title
            and self._weight(best) >= _ARTICLE_SHARE * self._weight(region)
            else None
        )

    def _slots_in(self, element: Element) -> list[Slot]:
        return list(
            dict.fromkeys(self._slots[node] for node in _iter_content_elements(element))
        )

    def _weight(self, element: Element) -> float:
        return sum(
            slot.varying_chars + _TEMPLATE_WEIGHT * slot.template_chars
            for slot in self._slots_in(element)
        )

    def _has_title(self, element: Element) -> bool:
        titles = (
            (node, block)
            for node in _iter_content_elements(element)
            for block in node.blocks
            if block.is_title
        )
        return any(not self._slots[node].is_template(block) for node, block in titles)

    def _content(self, element: Element, include_template: bool) -> Iterator[str]:
        slot = self._slots[element]
        for item in element.items:
            if isinstance(item, Element):
                if not item.is_furniture:
                    yield from self._content(item, include_template)
            elif (include_template or not slot.is_template(item)) and (
                element.in_article or not slot.is_menu
            ):
                yield item.text


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page from one site. Duplicate pages count once when inferring the template."""
    trees = {html: parse(html) for html in sorted(set(pages))}
    wrapper = Wrapper(list(trees.values()))
    texts = {html: wrapper.article(tree) for html, tree in trees.items()}
    return [texts[html] for html in pages]


def count_matching_nodes(slot: Slot, element: Element) -> int:
    """Return the maximum number of node pairs that preserve depth and sibling order (simple tree matching)."""
    if slot.label != element.label:
        return 0
    child_score = sum(
        _build_score_matrix(*batch)[-1][-1]
        for batch in _batch_for_alignment(slot.children, element.runs)
    )
    return 1 + len(slot.leaves & element.leaves) + child_score


def _batch_for_alignment(
    slots: Sequence[Slot], runs: Sequence[list[Element]]
) -> Iterator[tuple[tuple, tuple]]:
    return zip_longest(
        batched(slots, _ALIGNMENT_BATCH_SIZE),
        batched(runs, _ALIGNMENT_BATCH_SIZE),
        fillvalue=(),
    )


def _build_score_matrix(
    slots: Sequence[Slot], runs: Sequence[list[Element]]
) -> list[list[int]]:
    """Build a matrix where [i][j] is the maximum number of nodes matched between the last i slots and last j runs."""
    scores = [[0] * (len(runs) + 1)]
    for slot in reversed(slots):
        prev_row, row = scores[-1], [0]
        for column, run in enumerate(reversed(runs)):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + count_matching_nodes(slot, run[0]),
                )
            )
        scores.append(row)
    return scores


def _align_slots(
    slots: Sequence[Slot], runs: Sequence[list[Element]]
) -> Iterator[tuple[Slot | None, list[Element] | None]]:
    """Yield the optimal alignment as ordered (slot, run) pairs, with None for gaps. Ties go to the earliest match."""
    scores = _build_score_matrix(slots, runs)
    i = len(slots)
    j = len(runs)
    while i or j:
        if (
            i
            and j
            and 0
            < count_matching_nodes(slots[-i], runs[-j][0])
            == scores[i][j] - scores[i - 1][j - 1]
        ):
            yield slots[-i], runs[-j]
            i, j = i - 1, j - 1
        elif i and scores[i][j] == scores[i - 1][j]:
            yield slots[-i], None
            i -= 1
        else:
            yield None, runs[-j]
            j -= 1


def _iter_content_elements(element: Element) -> Iterator[Element]:
    """Yield the element and its descendants, skipping boilerplate subtrees."""
    stack = [element]
    while stack:
        yield (current := stack.pop())
        stack += (child for child in current.children if not child.is_furniture)
