"""Parse HTML into a balanced tree of block elements and text nodes for wrapper induction."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end a text node. All others, including unknown ones, are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_WRAPPER_TAGS = frozenset("div form main".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# A class with one of these prefixes, such as has-sidebar, doesn't describe the element's role.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# Neither does a class with one of these suffixes, such as comments-open.
_STATE_KEYWORDS = frozenset("closed disabled enabled free open".split())
# On these elements, "header" refers to a section or table header, not the page header.
_CAPTION_TAGS = HEADING_TAGS | {"th", "thead", "tr"}
# Names that content management systems use for the article body.
_ARTICLE_BODY_NAMES = frozenset(
    "article-body entry-content post-body post-content".split()
)
# Text with fewer characters may be a tagline or byline, so it doesn't indicate an article.
MIN_ARTICLE_LENGTH = 80
# Replaces the names of apparent boilerplate that contains the article, such as a page-wide form.
_ARTICLE_CONTAINER_NAMES = ("#frame",)
# Beyond this depth, long container chains are flattened into their ancestor, keeping all text.
_MAX_DEPTH = 64
# Subtrees with at most this many nested levels are never flattened, regardless of their depth.
_PRESERVED_LEVELS = 16
# Tags and names that explicitly mark the main content.
_CONTENT_NAMES = frozenset("article article-body articlebody main".split())

# Every branch can match to the end of the page, so malformed markup never causes backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""",
    re.IGNORECASE,
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+")


@dataclass(slots=True)
class Block:
    """An element with its ``names`` and children, or a text node with its position on the page.

    ``leads`` is true if the element is or contains an ``h1`` or an element named as an article body.
    ``levels`` is the nesting depth below the element in the original page.
    """

    tag: str
    names: tuple[str, ...] = ()
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    place: int = 0
    linked: int = 0
    leads: bool = False
    levels: int = 0


def is_boilerplate(tag: str, names: tuple[str, ...]) -> bool:
    """Return whether the tag or names mark an element as a menu, ad, form, comment or similar."""
    if names == _ARTICLE_CONTAINER_NAMES:
        return False
    return tag in _BOILERPLATE_TAGS or any(
        _is_boilerplate_name(tag, name) for name in names
    )


def _is_boilerplate_name(tag: str, name: str) -> bool:
    words = re.split("[-_]+", re.sub(r"\d+", "", name))
    if words[0] in _MODIFIER_KEYWORDS or words[-1] in _STATE_KEYWORDS:
        return False
    matched_keywords = _BOILERPLATE_KEYWORDS.intersection(words)
    return bool(
        matched_keywords - {"header"} if tag in _CAPTION_TAGS else matched_keywords
    )


def _extract_element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """Return an element's class, id, role and itemprop values without page-specific numbers.

    Short numbers in classes are kept because they distinguish layout columns. A heading's id is
    skipped because it usually just repeats the heading text. Camel case is converted to kebab case.
    """
    values = " ".join(
        re.sub(r"\d+" if attribute.lower() == "id" else r"\d{3,}", "", "".join(value))
        for attribute, *value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        if tag not in HEADING_TAGS or attribute.lower() != "id"
    )
    return tuple(sorted(set(_CAMEL_CASE_BOUNDARY.sub("-", values).lower().split())))


def _decode_char_references(text: str) -> str:
    """Decode character references, including those over Python's integer conversion digit limit."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text


class _TagBalancer:
    """Builds the block tree incrementally, closing elements whose end tags are missing."""

    def __init__(self) -> None:
        self.path = [Block("html")]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._places = 0
        self._in_link = False
        # Number of open elements already known to contain an article.
        self._framed = 0

    def _attach(self, block: Block) -> None:
        self.path[-1].children.append(block)

    def _pop(self) -> str:
        block, parent = self.path.pop(), self.path[-1]
        parent.leads |= block.leads
        parent.levels = max(parent.levels, block.levels + 1)
        self._open[block.tag] -= 1
        self._framed = min(self._framed, len(self.path))
        return block.tag

    def add_text(self, text: str) -> None:
        self._pieces.append(_decode_char_references(text))
        self._linked += len(self._pieces[-1].strip()) * self._in_link

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._places += 1
            self._attach(
                Block(
                    TEXT_TAG, (), [], text, self._places, min(self._linked, len(text))
                )
            )
        self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_syntax_span = tag == "span" and self._open["pre"]
        names = (
            _extract_element_names(tag, attributes)
            if attributes and not is_syntax_span
            else ()
        )
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._open[tag]
            or is_boilerplate(tag, names)
        ):
            self.end_text()
            while tag in _BLOCK_TAGS and self.path[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
            block = Block(tag, names)
            self._attach(block)
            self.path.append(block)
            self._open[tag] += 1
        if tag == "h1" or not _ARTICLE_BODY_NAMES.isdisjoint(names):
            self.path[-1].leads = True
        if tag == "main" or tag == "h1" and self._open["article"]:
            for ancestor in self.path[self._framed :]:
                if ancestor.tag in _WRAPPER_TAGS and is_boilerplate(
                    ancestor.tag, ancestor.names
                ):
                    ancestor.names = _ARTICLE_CONTAINER_NAMES
            self._framed = len(self.path)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a" and not self._open[tag]
        if self._open[tag] or tag in _BLOCK_TAGS:
            self.end_text()
        while self._open[tag] and self._pop() != tag:
            continue

    def finish(self) -> Block:
        self.end_text()
        while len(self.path) > 1:
            self._pop()
        return self.path[0]


def _limit_depth(root: Block) -> None:
    """Flatten the tree in place to a safe recursion depth without moving text out of boilerplate.

    Boilerplate elements are never unwrapped, but those at the end of a long chain become siblings.
    An article is only ever merged into another article.
    """
    stack = [(child, root, root, 1, False) for child in reversed(root.children)]
    root.children = []
    while stack:
        block, parent, anchor, depth, in_content = stack.pop()
        if block.levels <= _PRESERVED_LEVELS:
            parent.children.append(block)
            continue
        children, block.children = block.children, []
        is_excluded = is_boilerplate(block.tag, block.names)
        is_content = not _CONTENT_NAMES.isdisjoint((block.tag, *block.names))
        is_outermost = not (
            is_boilerplate(anchor.tag, anchor.names) if is_excluded else in_content
        )
        can_nest = is_outermost or depth < _MAX_DEPTH + _PRESERVED_LEVELS
        if (
            depth < _MAX_DEPTH
            or (is_excluded or is_content)
            and can_nest
            and parent is anchor
        ):
            anchor.children.append(block)
            parent, anchor, depth = block, block, depth + 1
        elif is_excluded:
            anchor.children.append(block)
            parent = block
        in_content |= is_content
        stack += [
            (child, parent, anchor, depth, in_content) for child in reversed(children)
        ]


def _prose(block: Block) -> int:
    """Count the non-link characters in a block, excluding nested headings and boilerplate."""
    content = (
        c
        for c in block.children
        if not (c.tag in HEADING_TAGS or is_boilerplate(c.tag, c.names))
    )
    return len(block.text) - block.linked + sum(map(_prose, content))


def _find_candidate_containers(
    block: Block, ancestors: list[Block]
) -> Iterator[list[Block]]:
    """Yield each chain of nested boilerplate that may contain the article, outermost first."""
    for child in (child for child in block.children if child.leads):
        if not is_boilerplate(child.tag, child.names):
            yield from _find_candidate_containers(child, ancestors)
        elif child.tag != "aside":
            yield [*ancestors, child]
            yield from _find_candidate_containers(child, [*ancestors, child])


def _unmark_article_containers(root: Block) -> None:
    """Unmark boilerplate with the title and most of the prose, as it is mislabelled or unclosed."""
    containers = max(
        _find_candidate_containers(root, []),
        key=lambda chain: _prose(chain[-1]),
        default=[],
    )
    if containers and _prose(containers[-1]) > max(_prose(root), MIN_ARTICLE_LENGTH):
        for container in containers:
            container.names = _ARTICLE_CONTAINER_NAMES


def parse_blocks(html: str) -> Block:
    """Parse HTML into a block tree, dropping scripts, styles, the title, comments and inline tags."""
    balancer, position = _TagBalancer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            balancer.add_text(html[position : match.start()])
        position = match.end()
        tag = (match[3] or "").lower()
        if tag in ("br", "hr"):
            balancer.add_text(" ")
        elif tag and tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            if not match[2]:
                balancer.start(tag, match[4])
            if match[2] or match[4].endswith(('"/', "'/", " /")) or match[4] == "/":
                balancer.end(tag)
    balancer.add_text(html[position:])
    root = balancer.finish()
    _limit_depth(root)
    _unmark_article_containers(root)
    return root
