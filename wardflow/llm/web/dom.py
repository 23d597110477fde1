"""A lenient HTML parser that keeps only the layout structure: nested containers and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple, Self

# Tags that are boilerplate regardless of their text, followed by the other structural tags.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer menu nav select".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center details div dl figure form header main ol section table td ul".split()
)
# Tags that only end a text block. Unlisted tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_VOID_BREAK_TAGS = frozenset(["br", "hr"])
# Tags treated as leaf nodes. Their number varies with the text, so each is counted once per container.
_LEAF_TAGS = frozenset(["h1", "p"])
# Tags whose content is not rendered as text, mapped to the pattern that ends that content.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_CLOSED_BY = {
    "p": _CONTAINER_TAGS | _BLOCK_TAGS,
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tokens in a class, id or role that mark menus, headers, footers, sidebars, notices, ads and comments.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sidebar social sponsor sponsored subscribe""".split()
)

# Matches a tag, comment or declaration. Unclosed markup consumes the rest of the input, keeping matching linear-time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|\S*)""", re.IGNORECASE
)

_MAX_DEPTH = 100
_MIN_LIST_ITEMS = 3


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, with HTML entities decoded and whitespace collapsed."""

    text: str
    link_chars: int
    is_title: bool


@dataclass(eq=False)
class Element:
    """A container node. `names` holds its class, id and role tokens; `items` holds its contents in document order.

    `leaves` distinguishes containers with a title or paragraphs from those with bare text, even among plain `div`s.
    """

    tag: str
    names: tuple[str, ...] = ()
    items: list[Block | Self] = field(default_factory=list)
    leaves: set[str] = field(default_factory=set)
    in_article: bool = False

    @cached_property
    def label(self) -> tuple[str, ...]:
        """The key that two elements must share to be aligned."""
        return self.tag, *self.names[:1]

    @cached_property
    def children(self) -> list[Self]:
        return [item for item in self.items if isinstance(item, Element)]

    @cached_property
    def blocks(self) -> list[Block]:
        return [item for item in self.items if isinstance(item, Block)]

    @cached_property
    def runs(self) -> list[list[Self]]:
        """The children, with each list of same-shaped siblings, such as comments or table cells, as one entry."""
        groups = (
            list(run)
            for _, run in groupby(self.children, key=lambda child: child.shape)
        )
        return [
            entry
            for run in groups
            for entry in (
                [run] if len(run) >= _MIN_LIST_ITEMS else [[child] for child in run]
            )
        ]

    @cached_property
    def shape(self) -> int:
        return hash(
            (self.label, frozenset(self.leaves), *(run[0].shape for run in self.runs))
        )

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the markup indicates boilerplate. A form or 'has-sidebar' that wraps the whole page is exempt."""
        if self.tag == "header":
            return not self.in_article
        has_boilerplate_hint = (
            self.tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(self.names)
        )
        return self.tag in _BOILERPLATE_TAGS or (
            has_boilerplate_hint and not self._wraps_page
        )

    @cached_property
    def _wraps_page(self) -> bool:
        has_title = any(block.is_title for block in self.blocks) and (
            self.in_article or len(self.blocks) > 2
        )
        return (
            self.tag == "main"
            or has_title
            or any(child._wraps_page for child in self.children)
        )


def parse(html: str) -> Element:
    """Parse HTML into an element tree. Accepts any string, including malformed markup."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag in _HIDDEN_TAG_END_PATTERNS and not attributes.endswith("/"):
            position = _HIDDEN_TAG_END_PATTERNS[tag].search(html, position).start()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("html")
        self._path = [("html", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = self._in_title = False

    def add_text(self, text: str) -> None:
        if text:
            self._texts.append(unescape(text))
            if self._in_link:
                self._link_chars += len(self._texts[-1].strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._path[-1][1].items.append(
                    Block(text, min(self._link_chars, len(text)), self._in_title)
                )
            self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _VOID_BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            self._in_title = tag == "h1"
            while tag in _CLOSED_BY.get(self._path[-1][0], ()):
                self._leave()
            names = _extract_attribute_tokens(attributes)
            if tag in _CONTAINER_TAGS or (
                tag not in ("body", "h1")
                and not _BOILERPLATE_KEYWORDS.isdisjoint(names)
            ):
                self._enter(tag, names)
            elif tag in _LEAF_TAGS:
                self._path[-1][1].leaves.add(tag)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            self._in_title = False
            if self._path[-1][0] == tag or (
                tag in _CONTAINER_TAGS and self._open_tags[tag]
            ):
                while self._leave() != tag:
                    continue

    def _enter(self, tag: str, names: tuple[str, ...]) -> None:
        """Open an element. As in a browser, elements beyond the maximum depth become siblings of their parent."""
        self._open_tags[tag] += 1
        element = Element(tag, names, in_article=self._open_tags["article"] > 0)
        self._path[min(len(self._path), _MAX_DEPTH) - 1][1].items.append(element)
        self._path.append((tag, element))

    def _leave(self) -> str:
        tag, _ = self._path.pop()
        self._open_tags[tag] -= 1
        if len(self._path) > _MAX_DEPTH:
            # Reopen the parent as a new element so that later content comes after the element just closed.
            parent_tag, parent = self._path.pop()
            self._open_tags[parent_tag] -= 1
            self._enter(parent_tag, parent.names)
        return tag


@lru_cache(maxsize=1024)
def _extract_attribute_tokens(attributes: str) -> tuple[str, ...]:
    return tuple(
        re.findall(
            "[a-z]+", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes)).lower()
        )
    )
