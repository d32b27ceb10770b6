"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each distinct paragraph's digest goes into one cell in each of three tables. A cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two such *sketches* cancels the
shared paragraphs. A digest can be recovered from a *pure* cell, which holds only that digest, and
*peeling* it from its other cells exposes more. If peeling fails, it is retried with wider sketches.

A sketch is a sparse array of its non-empty cells, so every step is a sort within one row. This uses
only built-in functions, needs no shuffle, and avoids cost quadratic in the document length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from axleyard.llm.expressions import bind, long_array_literal
from axleyard.llm.tables import null_to_empty

NUM_HASH_TABLES = 3
# Cells per table in a fingerprint. Sufficient for versions that differ in only a few paragraphs.
BASE_WIDTH = 4
_RETRY_WIDTHS = [BASE_WIDTH * 32**attempt for attempt in range(1, 6)]
_PEELING_PASSES = 12
_INDEX_MASK = (1 << 32) - 1


def _make_cell(
    position: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    fields = {
        "place": position,
        "count": count,
        "digests": digest_xor,
        "checks": checksum_xor,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's cell entries, one per hash table."""
    positions = [
        F.pmod(F.xxhash64(digest, F.lit(n)), width) * NUM_HASH_TABLES + n
        for n in range(NUM_HASH_TABLES)
    ]
    return F.array(
        *(
            _make_cell(position, count, digest, _checksum(digest))
            for position in positions
        )
    )


def _is_pure_cell(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (_checksum(cell.digests) == cell.checks)


def _add_cells(a: Column, b: Column) -> Column:
    digest_xor = a.digests.bitwiseXOR(b.digests)
    checksum_xor = a.checks.bitwiseXOR(b.checks)
    return _make_cell(a.place, a["count"] + b["count"], digest_xor, checksum_xor)


def _null_if_empty(cell: Column) -> Column:
    return F.when((cell["count"] != 0) | (cell.digests != 0) | (cell.checks != 0), cell)


def _total(entries: Column) -> Column:
    """Sum the entries by ``place`` and drop cells that cancel out.

    Entries are sorted by an integer key with ``place`` in the high 32 bits and the index in the low.
    """

    def sum_runs(cells: Column, keys: Column) -> Column:
        def get_entry(key: Column) -> Column:
            return cells[key.bitwiseAND(_INDEX_MASK).cast("int")]

        def index_if_run_end(key: Column, index: Column) -> Column:
            return F.when(
                F.get(keys, index + 1) <= key.bitwiseOR(_INDEX_MASK), -1
            ).otherwise(index)

        def sum_run(prev_end: Column, end: Column) -> Column:
            other_entries = F.transform(
                F.sequence(prev_end + 1, end - 1), lambda i: get_entry(keys[i])
            )
            run_sum = F.aggregate(
                other_entries, get_entry(keys[end]), _add_cells, _null_if_empty
            )
            return F.when(prev_end + 1 == end, get_entry(keys[end])).otherwise(run_sum)

        return bind(
            F.array_remove(F.transform(keys, index_if_run_end), -1),
            lambda ends: F.transform(
                ends,
                lambda end, run: sum_run(
                    F.coalesce(F.get(ends, run - 1), F.lit(-1)), end
                ),
            ),
        )

    def sort_and_sum(cells: Column) -> Column:
        keys = F.transform(
            cells, lambda entry, index: F.shiftleft(entry.place, 32) + index
        )
        return bind(
            F.sort_array(keys), lambda sorted_keys: sum_runs(cells, sorted_keys)
        )

    return F.array_compact(bind(entries, sort_and_sum))


def _digests_to_cells(digests: Column, count: int, width: Column) -> Column:
    return F.flatten(
        F.transform(
            digests, lambda digest: _digest_to_cells(digest, F.lit(count), width)
        )
    )


def sketch(digests: Column, width: Column) -> Column:
    """Build a sketch from distinct digests, with ``width`` cells per table."""
    return _total(_digests_to_cells(digests, 1, width.cast("long")))


def subtract_sketches(old: Column, new: Column) -> Column:
    """Return ``old - new`` for equal-width sketches. Digests only in ``new`` count as negative."""
    negated = F.transform(
        new, lambda c: _make_cell(c.place, -c["count"], c.digests, c.checks)
    )
    return _total(F.concat(old, negated))


def peel_sketch(difference: Column, width: Column) -> Column:
    """Decode a sketch difference into ``removed`` and ``added`` digests; null if peeling fails."""

    def make_state(cells: Column, recovered: Column) -> Column:
        return F.struct(cells.alias("cells"), recovered.alias("found"))

    def find_pure_digests(cells: Column) -> Column:
        pure_cells = F.filter(cells, _is_pure_cell)
        return F.array_distinct(
            F.transform(pure_cells, lambda c: c.digests * c["count"])
        )

    def peel_digests(state: Column, signed_digests: Column) -> Column:
        inverse_entries = F.transform(
            signed_digests,
            lambda d: _digest_to_cells(
                F.abs(d), -F.signum(d).cast("int"), width.cast("long")
            ),
        )
        cells = _total(F.concat(state.cells, F.flatten(inverse_entries)))
        return F.when(
            F.size(signed_digests) > 0,
            make_state(cells, F.concat(state.found, signed_digests)),
        )

    def peel_once(state: Column, _: Column) -> Column:
        peeled = bind(
            find_pure_digests(state.cells), lambda digests: peel_digests(state, digests)
        )
        return F.when(F.size(state.cells) > 0, peeled).otherwise(state)

    def build_result(state: Column) -> Column:
        removed = F.filter(state.found, lambda d: d > 0)
        added = F.transform(F.filter(state.found, lambda d: d < 0), lambda d: -d)
        result = F.struct(
            F.sort_array(removed).alias("removed"), F.sort_array(added).alias("added")
        )
        return F.when(F.size(state.cells) == 0, result)

    initial_state = make_state(difference, long_array_literal([]))
    return F.aggregate(
        long_array_literal(range(_PEELING_PASSES)),
        initial_state,
        peel_once,
        build_result,
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Return a positive 63-bit hash, reserving the sign to mark which version has the paragraph."""
    return F.greatest(F.shiftrightunsigned(F.xxhash64(paragraph), 1), F.lit(1))


def sketch_text(text: Column | str, paragraph_break: str = "\n") -> Column:
    """Return a text's ``sketch`` (its fingerprint) and the ``digests`` needed for retries.

    Paragraphs are trimmed. Order, duplicates and blank paragraphs are ignored, so null, empty and
    blank texts all produce an empty sketch. As a row-wise expression, this works on any DataFrame.
    """
    lines = F.split(null_to_empty(text), paragraph_break)
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )
    return bind(
        F.array_distinct(F.transform(paragraphs, paragraph_digest)),
        lambda digests: F.struct(
            sketch(digests, F.lit(BASE_WIDTH)).alias("sketch"), digests.alias("digests")
        ),
    )


def serialise_sketch(text_sketch: Column) -> Column:
    """Serialise a sketch: its width, then each cell's place, count, digests and checks in base 36."""

    def serialise_cell(cell: Column) -> Column:
        fields = (
            cell[name].cast("string")
            for name in ("place", "count", "digests", "checks")
        )
        return F.concat_ws(".", *(F.conv(field, 10, 36) for field in fields))

    return F.concat_ws(
        "-", F.lit(str(BASE_WIDTH)), F.transform(text_sketch.sketch, serialise_cell)
    )


def compare_sketches(old: Column, new: Column) -> Column:
    """Compare two results of ``sketch_text``.

    Returns the ``removed`` and ``added`` paragraph digests, the ``width`` at which peeling
    succeeded, and ``likeness``: the paragraph sets' Jaccard similarity, or 1 if both are empty.
    """

    def try_peel(difference: Column, width: Column) -> Column:
        return peel_sketch(difference, width).withField("width", width.cast("long"))

    def recover_changes(pair: Column) -> Column:
        old_doc, new_doc = pair[0], pair[1]
        min_changes = F.abs(F.size(old_doc.digests) - F.size(new_doc.digests))

        def retry(result: Column, width: Column) -> Column:
            # Sketches are linear, so summing both sides' signed entries gives the difference directly.
            entries = _digests_to_cells(old_doc.digests, 1, width), _digests_to_cells(
                new_doc.digests, -1, width
            )
            should_retry = result.isNull() & (min_changes < width * NUM_HASH_TABLES)
            return F.when(
                should_retry, try_peel(_total(F.concat(*entries)), width)
            ).otherwise(result)

        def add_similarity(result: Column) -> Column:
            intersection_size = F.size(old_doc.digests) - F.size(result.removed)
            union_size = F.size(old_doc.digests) + F.size(result.added)
            return result.withField(
                "likeness",
                F.when(union_size > 0, intersection_size / union_size).otherwise(1.0),
            )

        first_attempt = try_peel(
            subtract_sketches(old_doc.sketch, new_doc.sketch), F.lit(BASE_WIDTH)
        )
        return F.aggregate(
            long_array_literal(_RETRY_WIDTHS), first_attempt, retry, add_similarity
        )

    return bind(F.array(old, new), recover_changes)
