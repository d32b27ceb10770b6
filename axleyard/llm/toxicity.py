"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.llm.batches import CodePointBatch, map_texts, to_list_array
from axleyard.llm.sampling import sample_texts
from axleyard.llm.tables import null_to_empty
from axleyard.llm.text_cnn import TextCnn, fit_text_cnn
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import materialize

DEFAULT_THRESHOLD = 0.7
_NUM_THRESHOLD_LEVELS = 100
# Each shift of this size away from the default threshold must fix one misclassified document.
_SHIFT_PER_ERROR = 0.1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = CodePointBatch(texts).words()
    return words.hashes.astype(np.int32), words.offsets


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 24 << 20,
) -> TextCnn:
    """Train on up to ``max_examples`` untruncated labelled texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``, which is 0 for non-toxic documents. Rows with a null are
    ignored, and duplicates count once. Without labels the model rejects nothing.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("label") != 0).cast("int").alias("label")
    )
    word_hashes = map_texts(
        lambda texts: to_list_array(*_hash_words(texts)), "text", "array<int>"
    )
    sample = sample_texts(docs, binary_labels, max_examples, max_bytes)
    examples = (
        sample.select("place", "label", word_hashes.alias("words"))
        .toArrow()
        .sort_by("place")
    )
    hash_lists = examples["words"].combine_chunks()
    offsets = np.append(0, np.cumsum(hash_lists.value_lengths().to_numpy()))
    return fit_text_cnn(
        hash_lists.flatten().to_numpy(), offsets, examples["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 that depends only on the full ``text``.

    Null text is scored as an empty string. Rows are scored independently, so duplicates are kept
    and empty input gives empty output. Other columns are preserved.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*_hash_words(texts)))

    return docs.withColumn("toxicity", map_texts(score_texts, "text", "double"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` that minimises classification errors for each labelled ``lang``.

    All labelled rows are used. Distance from ``default`` is penalised, so ties and languages with
    few labels stay at or near it. Documents with no language are calibrated together under ''.
    """
    level = F.floor(F.col("toxicity") * _NUM_THRESHOLD_LEVELS).alias("level")
    binary_labels = (
        labels.select("doc_id", (F.col("label") != 0).alias("toxic"))
        .dropna()
        .distinct()
    )
    labelled = scored.select("doc_id", null_to_empty("lang").alias("lang"), level).join(
        binary_labels, "doc_id"
    )
    histogram = labelled.groupBy("lang", "level", "toxic").count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_NUM_THRESHOLD_LEVELS - 1)))
    )
    is_misclassified = (F.col("level") >= F.col("cut")) != F.col("toxic")
    error_counts = candidates.groupBy(
        "lang", (F.col("cut") / _NUM_THRESHOLD_LEVELS).alias("threshold")
    ).agg(F.sum(is_misclassified.cast("long") * F.col("count")).alias("errors"))
    shift = F.abs(F.col("threshold") - default)
    cost = F.struct(
        F.round(F.col("errors") + shift / _SHIFT_PER_ERROR, 6), shift, "threshold"
    )
    thresholds = error_counts.groupBy("lang").agg(
        F.min_by("threshold", cost).alias("threshold")
    )
    return materialize(thresholds, "thresholds")


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or replace ``threshold``, looked up by ``lang``, and the ``rejected`` flag.

    Scores at or above the threshold are rejected. Uncalibrated languages use ``default``.
    """
    packed = scored.select(
        null_to_empty("lang").alias("lang"), F.struct("*").alias("row")
    )
    joined = lookup_join(packed, thresholds, ["lang"], "left")
    threshold = F.coalesce("threshold", F.lit(default))
    row = F.col("row").withField("threshold", threshold)
    # Keep ``rejected`` non-nullable, or a filter on it would rescore every text for the null check.
    row = row.withField("rejected", F.coalesce("row.toxicity", F.lit(0.0)) >= threshold)
    return joined.select(row.alias("row")).select("row.*")
