"""Infer a site's template as a union-free regular expression (Crescenzi et al., 2001).

The wrapper is initialised from the first page, and each subsequent page is aligned with it.
Mismatched text becomes a data field (*slot*), consecutive repeats become *repeated*, and a sequence
missing from one side becomes *optional*. Each term stores its matched text, so inference also
extracts the data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter

from axleyard.llm.html_blocks import TEXT_TAG, Block

GROUP = "#group"
_MAX_GROUP_LENGTH = 4
# Match terms by tag, names and children first, then fall back to tag and names only.
_ALIGNMENT_KEYS = (attrgetter("shape"), attrgetter("tag", "names"))


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node (text, element or sibling group) and its accumulated matches."""

    tag: str
    names: tuple[str, ...]
    children: list["Term"]
    pages: set[int]
    shape: int
    texts: dict[int, list[Block]] = field(default_factory=dict)
    matches: int = 1
    optional: bool = False
    repeated: bool = False
    leads: bool = False
    paths: dict[int, list[int]] = field(default_factory=dict)

    def constant(self) -> str | None:
        """Return the term's text if it is identical in every match, otherwise None."""
        distinct_texts = {
            block.text for blocks in self.texts.values() for block in blocks
        }
        return distinct_texts.pop() if len(distinct_texts) == 1 else None

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: "Term") -> None:
        """Merge ``other`` into this term in place, generalising it to match both."""
        self.children = _align_terms(self.children, other.children, _ALIGNMENT_KEYS)
        self.pages |= other.pages
        self.paths |= other.paths
        self.matches += other.matches
        self.optional |= other.optional
        self.repeated |= other.repeated
        for page, blocks in other.texts.items():
            self.texts.setdefault(page, []).extend(blocks)

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.tag == TEXT_TAG:
            body = self.constant() or TEXT_TAG
        elif self.tag != GROUP:
            body = f"<{'.'.join([self.tag, *self.names])}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _merge_terms(left: Sequence[Term], right: Sequence[Term]) -> Sequence[Term]:
    for term, other in zip(left, right, strict=True):
        term.absorb(other)
    return left


def _make_group(terms: list[Term]) -> Term:
    shape = hash(tuple(term.shape for term in terms))
    return Term(GROUP, (), terms, set().union(*(term.pages for term in terms)), shape)


def _apply_matching_groups(terms: list[Term], others: list[Term]) -> list[Term]:
    """Group the subsequences that match a group in ``others``, so both sides can be aligned."""
    group_lengths = {
        other.shape: len(other.children) for other in others if other.tag == GROUP
    }
    result, pos = [], 0
    while group_lengths and pos < len(terms):
        candidates = (
            _make_group(terms[pos : pos + length])
            for length in range(2, _MAX_GROUP_LENGTH + 1)
        )
        group = next(
            (candidate for candidate in candidates if candidate.shape in group_lengths),
            None,
        )
        result.append(group or terms[pos])
        pos += len(group.children) if group else 1
    return result or terms


def _align_terms(
    left: list[Term], right: list[Term], key_funcs: Sequence[attrgetter]
) -> list[Term]:
    """Align two sequences into one that matches both, marking unmatched terms as optional."""
    if not (left and right and key_funcs):
        for term in left + right:
            term.optional = True
        return left + right
    key_func = key_funcs[0]
    if list(map(key_func, left)) == list(map(key_func, right)):
        return _merge_terms(left, right)
    left, right = _apply_matching_groups(left, right), _apply_matching_groups(
        right, left
    )
    matcher = SequenceMatcher(
        None, list(map(key_func, left)), list(map(key_func, right))
    )
    aligned = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        pair = left[left_start:left_end], right[right_start:right_end]
        aligned += (
            _merge_terms(*pair)
            if opcode == "equal"
            else _align_terms(*pair, key_funcs[1:])
        )
    return aligned


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive subsequences with the same shape into one repeated term."""
    shapes = [term.shape for term in terms]
    collapsed = []
    pos = 0
    while pos < len(terms):
        term, end = terms[pos], pos + 1
        for length in range(1, min(_MAX_GROUP_LENGTH, (len(terms) - pos) // 2) + 1):
            pattern = shapes[pos : pos + length]
            if pattern == shapes[pos + length : pos + 2 * length]:
                end = pos + length
                while pattern == shapes[end : end + length]:
                    _merge_terms(terms[pos : pos + length], terms[end : end + length])
                    end += length
                term = _make_group(terms[pos : pos + length]) if length > 1 else term
                term.repeated = True
                break
        collapsed.append(term)
        pos = end
    return collapsed


def build_page_wrapper(block: Block, page_no: int) -> Term:
    """Build the wrapper for a single page, collapsing consecutive repeats."""
    if block.tag == TEXT_TAG:
        return Term(TEXT_TAG, (), [], {page_no}, 0, {page_no: [block]})
    children = _collapse_repeats(
        [build_page_wrapper(child, page_no) for child in block.children]
    )
    child_signatures = frozenset((child.tag, child.names) for child in block.children)
    shape = hash((block.tag, block.names, block.leads, child_signatures))
    return Term(block.tag, block.names, children, {page_no}, shape, leads=block.leads)


def merge_wrappers(wrappers: Iterable[Term]) -> Term:
    """Merge all wrappers into the first in place and return it. Requires at least one."""
    remaining = iter(wrappers)
    wrapper = next(remaining)
    for other in remaining:
        wrapper.absorb(other)
    return wrapper


def infer_wrapper(pages: Sequence[Block]) -> Term:
    """Infer a wrapper that matches all pages, numbered from 0. Requires at least one page."""
    return merge_wrappers(
        build_page_wrapper(page, page_no) for page_no, page in enumerate(pages)
    )
