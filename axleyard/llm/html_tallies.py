"""Per-path statistics across all pages of a host, computed from mergeable partial aggregates.

A term's paths depend only on its own page, so they are independent of cohort assignment.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from axleyard.llm.html_blocks import TEXT_TAG, is_boilerplate, parse_blocks
from axleyard.llm.wrappers import GROUP, Term, build_page_wrapper
from axleyard.scaling.joins import make_hot_key_finder, lookup_join
from axleyard.scaling.scratch import materialize

# Text outside the article flow is template text if it is identical on at least this many pages.
MIN_TEMPLATE_PAGES = 3
# When unnamed, these elements can only be distinguished from their siblings by their children.
_CONTAINER_TAGS = frozenset("div section table td tr".split())

_SUM_COLUMNS = ("pages", "matches", "repeats", "characters", "linked")
_LEAST = ("least_text", "least_page")
_GREATEST = ("greatest_text", "greatest_page")
_PATH_COUNTS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("host", "cohort", "path", *_SUM_COLUMNS, *_LEAST, *_GREATEST)
)


class PathStats(NamedTuple):
    """Totals for one path across a host's pages, and whether it contains template text."""

    pages: int
    matches: int
    repeats: int
    characters: int
    linked: int
    is_template: bool


def _hash(*values: object) -> int:
    return xxh3_64_intdigest(repr(values).encode()) - (1 << 63)


def _get_content_children(term: Term) -> list[Term]:
    """Return non-boilerplate children, flattening groups because not every page forms them."""
    children = (
        m for c in term.children for m in (c.children if c.tag == GROUP else [c])
    )
    return [child for child in children if not is_boilerplate(child.tag, child.names)]


def located_wrapper(html: str, page_index: int) -> Term:
    """Build one page's wrapper and assign ``paths`` to every term outside boilerplate.

    The first path is the term's position in the layout. Text nodes get additional paths, any of
    which can identify constant text: by tags and names only, by rank among similar siblings, and as
    the last such sibling. This detects template text even when optional siblings shift its position.
    Titles also get the tags-and-names path, which counts their pages regardless of layout.
    """
    wrapper = build_page_wrapper(parse_blocks(html), page_index)
    stack = [(wrapper, _get_content_children(wrapper), 0, 1, 2, True)]
    while stack:
        term, children, layout_path, name_path, rank_path, is_last = stack.pop()
        term.paths[page_index] = (
            [layout_path, name_path] if term.tag in (TEXT_TAG, "h1") else [layout_path]
        )
        if term.tag == TEXT_TAG:
            term.paths[page_index] += (
                [rank_path, _hash(name_path)] if is_last else [rank_path]
            )
        last_by_kind = {(c.tag, c.names, c.leads): c for c in children}
        ranks = Counter()
        for child in children:
            kind, grandchildren = (
                child.tag,
                child.names,
                child.leads,
            ), _get_content_children(child)
            is_unnamed_container = child.tag in _CONTAINER_TAGS and not child.names
            signature = kind, *sorted(
                {(c.tag, c.names) for c in grandchildren}
                if is_unnamed_container
                else ()
            )
            ranks[kind] += 1
            ranks[signature] += 1
            paths = (
                _hash(layout_path, signature, ranks[signature]),
                _hash(name_path, child.tag, child.names),
                _hash(rank_path, kind, ranks[kind]),
            )
            stack.append(
                (child, grandchildren, *paths, is_last and last_by_kind[kind] is child)
            )
    return wrapper


def _count_page_paths(html: str) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Yield each path in a page with its ``_SUM_COLUMNS``, ``_LEAST`` and ``_GREATEST`` values."""
    terms = [term for term in located_wrapper(html, 0).walk() if term.paths]
    term_hashes = [
        [_hash(block.text) for block in term.texts.get(0, ())] or [0] for term in terms
    ]
    page_hash = _hash(term_hashes)
    for term, hashes in zip(terms, term_hashes):
        blocks = term.texts.get(0, ())
        lengths = sum(len(block.text) for block in blocks), sum(
            block.linked for block in blocks
        )
        counts = (
            1,
            term.matches,
            int(term.repeated),
            *lengths,
            min(hashes),
            page_hash,
            max(hashes),
            page_hash,
        )
        yield from ((path, counts) for path in term.paths[0])


def _count_batch_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per host and path (null cohort), plus cohort-to-path mapping rows."""
    agg_funcs = (
        dict.fromkeys(_SUM_COLUMNS, sum)
        | dict.fromkeys(_LEAST, min)
        | dict.fromkeys(_GREATEST, max)
    )
    for batch in batches:
        counts_by_path, paths_by_cohort = defaultdict(list), defaultdict(set)
        for row in (row.as_py() for row in batch.to_struct_array()):
            for path, counts in _count_page_paths(row["html"]):
                counts_by_path[row["host"], path].append(counts)
                paths_by_cohort[row["host"], row["cohort"]].add(path)
        aggregate_rows = (
            {"host": host, "path": path}
            | {
                name: agg(values)
                for (name, agg), values in zip(agg_funcs.items(), zip(*page_counts))
            }
            for (host, path), page_counts in counts_by_path.items()
        )
        mapping_rows = (
            {"host": host, "cohort": cohort, "path": path}
            for (host, cohort), paths in paths_by_cohort.items()
            for path in paths
        )
        rows = chain(aggregate_rows, mapping_rows)
        while chunk := list(islice(rows, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, _PATH_COUNTS_SCHEMA)


def compute_host_path_stats(pages: DataFrame) -> DataFrame:
    """Return host-level statistics as ``tally`` for each ``cohort`` and ``path`` in its ``html``.

    Text counts as template text if it is constant across enough pages that aren't all duplicates.
    """
    rows = pages.select("host", "cohort", "html").mapInArrow(
        _count_batch_paths, from_arrow_schema(_PATH_COUNTS_SCHEMA)
    )
    path_counts = materialize(rows, "path-counts")
    join_keys = ["host", "path"]
    is_template = (
        (F.sum("pages") >= MIN_TEMPLATE_PAGES)
        & (F.min("least_text") == F.max("greatest_text"))
        & (F.min("least_page") < F.max("greatest_page"))
    )
    stats = F.struct(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        is_template.alias("is_template"),
    )
    host_stats = (
        path_counts.where("cohort IS NULL").groupBy(join_keys).agg(stats.alias("tally"))
    )
    mappings = path_counts.where("cohort IS NOT NULL")
    path_sets = mappings.groupBy("host", "cohort").agg(
        F.collect_set("path").alias("paths")
    )
    cohort_paths = path_sets.select("host", "cohort", F.explode("paths").alias("path"))
    joined = lookup_join(
        cohort_paths,
        materialize(host_stats, "tallies"),
        join_keys,
        "inner",
        make_hot_key_finder(mappings),
    )
    return joined.select("cohort", "path", "tally")
