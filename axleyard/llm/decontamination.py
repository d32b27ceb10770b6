"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the k-gram hashes in each sliding window of words, only the least is kept as a *fingerprint*.
Equal windows have equal fingerprints, so joining those of documents and benchmark items misses no
shared window. Each hit is then extended to the windows that chose it and compared word for word.
Everything runs in built-in functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.llm.tables import document_key, null_to_empty
from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.scaling.sizing import spread

SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# The benchmark's fingerprints are broadcast as a bitmap of at most this many 64-bit cells.
BITMAP_CELLS = 1 << 21


def _words(text: str) -> Column:
    """Translating and splitting at spaces is several times as fast as a regular expression."""
    replacements = string.ascii_lowercase + " " * len(SEPARATORS)
    spaced = F.translate(
        null_to_empty(text), string.ascii_uppercase + SEPARATORS, replacements
    )
    return F.array_remove(F.split(spaced, " "), "")


def _index_range(count: Column) -> Column:
    """The numbers from 0 up to the count, and 0 in any case."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))


def _hash_ngram(words: str, start: Column, gram: int) -> Column:
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(gram)))


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _bitmap_cell_index() -> Column:
    return F.shiftright("fingerprint", 6).bitwiseAND(BITMAP_CELLS - 1).alias("cell")


def _bitmap_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(fingerprint & 63))")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The ``words`` of every window of every item; a shorter item is one window."""
    items = benchmark.select("item_id", _words("text").alias("words"))
    starts = items.withColumn(
        "start", F.explode(_index_range(F.size("words") - window + 1))
    )
    windows = starts.select(
        "item_id", F.slice("words", F.col("start") + 1, window).alias("words")
    )
    return windows.where(F.size("words") > 0).distinct()


def _winnow(docs: DataFrame, gram: int, reach: int) -> DataFrame:
    """The ``fingerprint`` of each run of windows that share their least of ``reach`` hashes.

    A run begins at ``start`` and lasts for at most ``reach`` windows. One always begins at 0.
    """
    worded = docs.select(
        document_key().alias("document"), _words("text").alias("words")
    )
    hashes = F.transform(
        _index_range(F.size("words") - gram + 1),
        lambda start: _hash_ngram("words", start, gram),
    )
    hashed = worded.withColumn("hashes", hashes)
    windows = hashed.withColumn(
        "start", F.explode(_index_range(F.size("hashes") - reach + 1))
    )
    left, *inside = (
        F.get("hashes", F.col("start") + offset) for offset in range(-1, reach)
    )
    least = _least(inside)
    begins_run = (F.col("start") == 0) | (inside[-1] == least) | (left < least)
    runs = windows.where(begins_run)
    return runs.select("document", "words", "start", least.alias("fingerprint"))


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, gram: int, lengths: list[int]
) -> DataFrame:
    """The document windows that have a benchmark fingerprint, and one row for every document."""
    reach = min(lengths) - gram + 1
    bitmap = windows.groupBy(_bitmap_cell_index()).agg(
        F.bit_or(_bitmap_bit_mask()).alias("bits")
    )
    runs = _winnow(docs, gram, reach).select("*", _bitmap_cell_index())
    is_hit = F.col("bits").bitwiseAND(_bitmap_bit_mask()) != 0
    hits = runs.join(F.broadcast(bitmap), "cell", "left").where(
        is_hit | (F.col("start") == 0)
    )
    extensions = [
        F.struct(
            (F.col("start") + offset).alias("first"), F.lit(length).alias("length")
        )
        for offset in range(reach)
        for length in lengths
    ]
    extended = hits.select("*", F.inline_outer(F.when(is_hit, F.array(*extensions))))
    end = F.col("first") + F.col("length")
    text = F.array_join(F.slice("words", F.col("first") + 1, F.col("length")), " ")
    return extended.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        "fingerprint",
        F.when(end <= F.size("words"), text).alias("window"),
        "first",
        end.alias("end"),
    )


def _fingerprint_windows(
    windows: DataFrame, gram: int, lengths: list[int]
) -> DataFrame:
    """The windows of those lengths, each with the fingerprint of its shortest length."""
    hashes = [
        _hash_ngram("words", F.lit(start), gram)
        for start in range(min(lengths) - gram + 1)
    ]
    return windows.where(F.size("words").isin(lengths)).select(
        "item_id",
        _least(hashes).alias("fingerprint"),
        F.array_join("words", " ").alias("window"),
    )


def _positions_to_spans(positions: Column) -> Column:
    """Ascending positions as half-open spans."""

    def edges(step: int) -> Column:
        return F.filter(
            positions, lambda at, i: ~F.get(positions, i + step).eqNullSafe(at + step)
        )

    def span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(edges(-1), edges(1), span)


def _summarise_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    keys = ["fingerprint", "window"]
    extended = candidates.dropna(subset=["window"])
    occurrences = lookup_join(
        extended, windows.select(*keys).distinct(), keys, "left_semi"
    )
    words = occurrences.selectExpr(
        "document", "explode(sequence(first, end - 1)) AS position"
    )
    hit = words.groupBy("document").agg(
        F.sort_array(F.collect_set("position")).alias("hit")
    )
    owners = lookup_join(extended.select("document", *keys).distinct(), windows, keys)
    items = owners.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    everyone = candidates.select("document", "n_words").distinct()
    positions = F.coalesce("hit", F.array())
    return (
        everyone.join(hit, "document", "left")
        .join(items, "document", "left")
        .select(
            "document.*",
            "n_words",
            F.size(positions).cast("long").alias("n_hit"),
            _positions_to_spans(positions).alias("hit_spans"),
            F.coalesce("items", F.array()).alias("item_ids"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence in a document of ``window`` consecutive words of a benchmark item.

    An item with fewer words, but not none, is sought whole. A to Z are lower-cased, and every ASCII
    character but letters and digits ends a word. Returns for every document ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (words inside an occurrence), those words' half-open
    ``hit_spans``, and the sorted ``item_ids``.

    A null text has no words. An item with a null id hits words but isn't listed. Rows that agree in
    id and text are one document, other columns are ignored, and an empty benchmark hits nothing.
    """
    if min(window, gram) < 1:
        raise ValueError("windows and grams need at least one word")
    docs = spread(docs.select("doc_id", "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.store(_build_benchmark_windows(benchmark, window))
        # Items shorter than a gram need shorter grams, and each gram length one pass of its own.
        lengths_by_gram: dict[int, list[int]] = {}
        for (length,) in windows.select(F.size("words")).distinct().collect() or [
            (window,)
        ]:
            lengths_by_gram.setdefault(min(gram, length), []).append(length)
        sought = {
            size: _fingerprint_windows(windows, size, of)
            for size, of in lengths_by_gram.items()
        }
        found = (
            _find_candidate_windows(docs, sought[size], size, of)
            for size, of in lengths_by_gram.items()
        )
        candidates = scratch.store(union_all(found))
        report = _summarise_matches(
            candidates, scratch.store(union_all(sought.values()))
        )
        return materialize(report, "contamination")


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` found no hit."""
    hit = contamination.where("n_hit > 0").select(
        F.struct("doc_id", "text_hash").alias("document")
    )
    packed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return lookup_join(
        packed, materialize(hit, "hit"), ["document"], "left_anti"
    ).select("row.*")
