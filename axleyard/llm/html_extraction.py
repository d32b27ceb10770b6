"""Extract the main text of web pages using wrappers inferred from each host's pages.

Each host is hash-partitioned into *cohorts* of bounded size, so large hosts use the whole cluster.
Every page contributes to its cohort's wrapper, which captures the site's repeated structure.
Template text detection and text length statistics are aggregated over the whole host.
"""

from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.llm.html_blocks import (
    HEADING_TAGS,
    MIN_ARTICLE_LENGTH,
    TEXT_TAG,
    Block,
    is_boilerplate,
)
from axleyard.llm.html_tallies import (
    MIN_TEMPLATE_PAGES,
    PathStats,
    compute_host_path_stats,
    located_wrapper,
)
from axleyard.llm.tables import null_to_empty
from axleyard.llm.wrappers import GROUP, Term, merge_wrappers
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Elements that make up an article's text flow, as opposed to layout containers.
_FLOW_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "dl",
    "figure",
}
# Elements treated as navigation when their link density is high.
_LISTING_TAGS = frozenset({"div", "section", "ul", "ol", "table"})
# A container holds the article if it exceeds this share of the prose among its siblings.
_DOMINANT_SHARE = 0.6
# Repeated paragraphs after a title are typical of articles, so they get extra weight.
_TITLED_WEIGHT = 4


class _PageExtractor:
    """Extracts one page's text from a wrapper, scoring terms with host-level path statistics."""

    def __init__(
        self, wrapper: Term, path_stats: dict[int, PathStats], page_index: int
    ) -> None:
        self._wrapper = wrapper
        self._tallies = path_stats
        self._page = page_index
        self._prose: dict[Term, float] = {}
        self._skipped: set[Term] = set()
        self._template: set[Term] = set()
        self._declared: list[Term] = []
        self._weigh(wrapper)

    def _tallies_of(self, term: Term) -> list[PathStats]:
        return [self._tallies[path] for path in term.paths[self._page]]

    def _is_repeated(self, term: Term) -> bool:
        return term.tag == GROUP or self._tallies_of(term)[0].repeats > 0

    def _holds_replies(self, term: Term) -> bool:
        """Return whether a term has only repeated articles, ignoring headings and boilerplate."""
        if term.tag == "article":
            (stats,) = self._tallies_of(term)
            return stats.matches > stats.pages
        content = [
            child for child in self._children(term) if child.tag not in HEADING_TAGS
        ]
        return bool(content) and all(map(self._holds_replies, content))

    def _weigh(self, term: Term, in_article: bool = False) -> tuple[float, float]:
        """Score a term and return its non-template prose and link character counts per page."""
        prose_chars = link_chars = 0
        if term.tag == TEXT_TAG:
            stats, *alternate_stats = self._tallies_of(term)
            if any(alternate.is_template for alternate in alternate_stats):
                self._template.add(term)
                return 0, 0
            link_chars = stats.linked / stats.pages
            prose_chars = stats.characters / stats.pages - link_chars
        child_in_article = in_article or _is_article(term)
        has_title = False
        body_chars = 0
        for child in self._children(term):
            if (
                child_in_article
                and body_chars > MIN_ARTICLE_LENGTH
                and self._holds_replies(child)
            ):
                self._skipped.add(child)
                continue
            child_prose, child_links = self._weigh(child, child_in_article)
            has_title |= child.tag == "h1" and child_prose > 0
            body_chars += 0 if child.tag in HEADING_TAGS else child_prose
            weight = 1
            if has_title and child.tag == "p" and self._is_repeated(child):
                weight = _TITLED_WEIGHT
            # Average repeated containers, such as teasers or comments, so they count as one item.
            if child.tag in ("div", "article") and (
                term.tag == GROUP or self._is_repeated(child)
            ):
                (stats,) = self._tallies_of(child)
                weight = stats.pages / stats.matches
            prose_chars = prose_chars + weight * child_prose
            link_chars = link_chars + weight * child_links
        if (
            term.tag in _LISTING_TAGS
            and link_chars > 4 * prose_chars
            and not (in_article and _is_plain_content(term))
        ):
            self._skipped.add(term)
            return 0, 0
        if _is_article(term) or _is_main(term):
            self._declared.append(term)
        self._prose[term] = prose_chars
        return prose_chars, link_chars

    def _weight(self, term: Term) -> float:
        return self._prose.get(term, 0)

    def _children(self, term: Term) -> Iterator[Term]:
        """Yield children on this page, except skipped terms and boilerplate (which has no paths)."""
        for child in term.children:
            pages = child.pages if child.tag == GROUP else child.paths
            if self._page in pages and child not in self._skipped:
                yield child

    def _blocks(self, term: Term, in_flow: bool) -> Iterator[tuple[Block, bool]]:
        """Yield this page's text blocks under a term, each flagged as content or template text."""
        is_content = in_flow or term not in self._template
        yield from ((block, is_content) for block in term.texts.get(self._page, ()))
        for child in self._children(term):
            child_in_flow = in_flow and (
                _is_plain_content(child) or self._weight(child) > 0
            )
            yield from self._blocks(child, child_in_flow or term.tag == "h1")

    def _titles(self, term: Term) -> Iterator[Term]:
        """Yield the ``h1`` elements under a term that are known to vary across pages."""
        for child in self._children(term):
            if child.tag != "h1":
                yield from self._titles(child)
            elif (
                self._weight(child)
                and self._tallies_of(child)[1].pages >= MIN_TEMPLATE_PAGES
            ):
                yield child

    def _names_site(self, term: Term) -> bool:
        return term.tag == "h1" and self._template.issuperset(self._children(term))

    def _narrow(self, term: Term) -> list[Term]:
        """Return each dominant container's sibling content, then the innermost such container."""
        children = list(self._children(term))
        containers = [
            c for c in children if c.tag not in _FLOW_TAGS and not self._is_repeated(c)
        ]
        dominant = max(containers, key=self._weight, default=None)
        total_weight = sum(map(self._weight, children))
        if (
            _is_article(term)
            or self._weight(dominant) <= _DOMINANT_SHARE * total_weight
        ):
            return [term]
        has_title = any(child.tag == "h1" and self._weight(child) for child in children)
        # Sections under one title belong to the same article, even if one is much longer.
        flow_tags = (
            _FLOW_TAGS | {"section"}
            if has_title and dominant.tag == "section"
            else _FLOW_TAGS
        )
        sibling_terms = []
        for child in children:
            if child is not dominant and not self._names_site(child):
                sibling_terms += (
                    [child] if child.tag in flow_tags else self._titles(child)
                )
        return sibling_terms + self._narrow(dominant)

    def main_text(self) -> str:
        content_root = max(self._declared, key=self._weight, default=self._wrapper)
        *extra_terms, article = self._narrow(content_root)
        candidates = list(self._blocks(article, in_flow=article is not self._wrapper))
        if content_root.tag != "article" and _is_article(content_root):
            # The title is outside an element marked as the article body.
            extra_terms = set(self._titles(self._wrapper)) - set(
                self._titles(content_root)
            )
        for term in extra_terms:
            candidates += self._blocks(term, in_flow=term.tag == "section")
        blocks = [block for block, is_content in candidates if is_content] or [
            block for block, _ in candidates
        ]
        return " ".join(block.text for block in sorted(blocks, key=attrgetter("place")))


def _is_plain_content(term: Term) -> bool:
    """Return whether an element is plain content; names or a ``div`` tag indicate layout."""
    return not term.names and term.tag != "div"


def _is_article(term: Term) -> bool:
    return term.tag == "article" or not {"article-body", "articlebody"}.isdisjoint(
        term.names
    )


def _is_main(term: Term) -> bool:
    return term.tag == "main" or "main" in term.names


def _extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of a cohort's pages. The path statistics row must precede the page rows.

    Only heavily duplicated rows overflow a single batch; each batch then gets its own wrapper.
    """
    path_stats = {}
    for batch in batches:
        for entry in batch["tallies"].flatten().to_pylist():
            path_stats[entry["path"]] = PathStats(**entry["tally"])
        pages = batch.drop_columns("tallies").filter(batch["html"].is_valid())
        if not len(pages):
            continue
        pages = pages.sort_by(
            [(name, "ascending") for name in ("page_id", "url", "html")]
        )
        indices = range(len(pages))
        wrapper = merge_wrappers(
            map(located_wrapper, pages["html"].to_pylist(), indices)
        )
        texts = pa.array(
            [_PageExtractor(wrapper, path_stats, i).main_text() for i in indices],
            pa.string(),
        )
        yield pages.select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Scripts, styles, elements marked as boilerplate, link lists, constant template
    text, containers next to the article and replies nested in it are removed. The article's own
    plain headings, paragraphs and lists are kept even if identical on every page, as is an article
    inside mislabelled or unclosed boilerplate.

    Null or empty HTML yields empty text. Pages without a URL are grouped as one host, and a
    single-page host gets its own wrapper. Duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output. ``cohort_pages`` and ``cohort_bytes`` limit the mean cohort
    size and don't affect template detection. The input must be deterministic across reads.
    """
    host_pages = pages.select(
        F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1).alias("host"),
        "page_id",
        "url",
        null_to_empty(F.make_valid_utf8("html")).alias("html"),
    )
    num_cohorts = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / cohort_bytes
    )
    large_hosts = (
        host_pages.groupBy("host")
        .agg(F.ceil(num_cohorts).alias("cohorts"))
        .where("cohorts > 1")
    )
    with_cohort_counts = lookup_join(
        host_pages, materialize(large_hosts, "large-hosts"), ["host"], "left"
    )
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1)))
    cohorts = with_cohort_counts.withColumn("cohort", F.xxhash64("host", salt))
    path_stats = compute_host_path_stats(cohorts.withColumn("host", F.xxhash64("host")))
    cohort_stats = path_stats.groupBy("cohort").agg(
        F.expr("collect_list(struct(path, tally)) AS tallies")
    )
    rows = cohorts.select("cohort", "page_id", "url", "html")
    rows = rows.unionByName(cohort_stats, allowMissingColumns=True).repartition(
        "cohort"
    )
    sorted_rows = rows.sortWithinPartitions("cohort", F.isnull("tallies"))
    schema = host_pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return sorted_rows.groupBy("cohort").applyInArrow(_extract_cohort, schema)
