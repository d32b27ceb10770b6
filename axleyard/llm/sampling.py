"""Fold assignment and size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from axleyard.llm.tables import null_to_empty
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import metadata_frame


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _is_sample_candidate(expected_rank: Column, sample_size: int) -> Column:
    """Check, with a wide margin, whether a row can be in a random order's first ``sample_size``.

    Without this prefilter, ``take`` would fetch ``sample_size`` rows from every partition.
    """
    return expected_rank < 2 * sample_size + 100


def sample_rows_by_hash(df: DataFrame, sample_size: int, *columns: str) -> list[Row]:
    """Return the ``sample_size`` rows with the lowest key hash. ``columns`` must be a unique key."""
    key_hash = F.xxhash64(*columns)
    expected_rank = (key_hash / float(1 << 64) + 0.5) * df.count()
    return (
        df.where(_is_sample_candidate(expected_rank, sample_size))
        .orderBy(key_hash, *columns)
        .take(sample_size)
    )


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Returns
    ``place``, ``text`` and ``label``, where ``place`` is a random order that interleaves the labels.
    Classes are balanced as far as the data allows, and texts are deduplicated per label. The sample
    depends only on the texts and labels.
    """
    text_hash = F.xxhash64(null_to_empty("text")).alias("text_hash")
    doc_metadata = docs.select(
        "doc_id", text_hash, F.octet_length(null_to_empty("text")).alias("size")
    )
    labelled = doc_metadata.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(labelled.drop("doc_id").distinct())
        with_label_counts = lookup_join(
            examples, scratch.store(examples.groupBy("label").count()), ["label"]
        )
        expected_rank = deterministic_uniform("text_hash") * F.col("count")
        prefiltered = with_label_counts.where(
            _is_sample_candidate(expected_rank, max_examples)
        )
        candidates = prefiltered.orderBy(expected_rank, "text_hash", "label").take(
            max_examples
        )
    selected, remaining_bytes = [], max_bytes
    for candidate in candidates:
        if candidate.size <= remaining_bytes:
            remaining_bytes -= candidate.size
            selected.append((len(selected), candidate.text_hash, candidate.label))
    schema = f"place int, text_hash bigint, label {dict(labels.dtypes)['label']}"
    sample_keys = F.broadcast(metadata_frame(docs.sparkSession, selected, schema))
    texts = docs.select(text_hash, null_to_empty("text").alias("text"))
    return (
        texts.join(sample_keys, "text_hash").select("place", "text", "label").distinct()
    )
