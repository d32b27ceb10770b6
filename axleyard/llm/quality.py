"""Document quality scoring with a Bradley-Terry model, thresholded at a corpus quantile.

A document's *strength* is a weighted sum of its features, and the log odds that one document is
preferred to another are the difference of their strengths.
"""

import math
import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.llm.batches import (
    CodePointBatch,
    lists_to_matrix,
    map_texts,
    matrix_to_lists,
    mix_hashes,
)
from axleyard.llm.sampling import sample_rows_by_hash
from axleyard.scaling.sizing import metadata_frame

# These characters are counted individually; all others are grouped by Unicode category.
_SPECIAL_CHARS = string.punctuation + "\n\t�"
_UNICODE_CATEGORIES = ("Lu", "L", "M", "N", "P", "S", "Z", "C")
_NUM_CHAR_CLASSES = len(_SPECIAL_CHARS) + len(_UNICODE_CATEGORIES)
# Lower bounds of the short, medium, long and very long word length buckets.
_WORD_LENGTHS = (1, 4, 8, 20)
NUM_FEATURES = 2 * (_NUM_CHAR_CLASSES + len(_WORD_LENGTHS) + 3)
# Smoothing terms added to each text's length so that short texts don't produce extreme ratios.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 50, 10

# Histogram bin width and maximum bins on each side of zero. Quantiles are exact after binning.
_STEP = 1 / 256
_MAX_STEPS = 1 << 15


def _classify_char(character: str) -> int:
    if character in _SPECIAL_CHARS:
        return _SPECIAL_CHARS.index(character)
    category = unicodedata.category(character)
    return len(_SPECIAL_CHARS) + _UNICODE_CATEGORIES.index(
        category if category == "Lu" else category[0]
    )


def _count_repeated_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    sorted_keys = np.sort(text_ids.astype(np.uint64) << 48 | hashes >> 16)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.bincount((duplicates >> 48).astype(np.intp), minlength=num_texts)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return character class, word length and repetition ratios, plus their square roots."""
    characters = CodePointBatch(texts)
    num_texts = len(texts)
    char_bins = characters.row_starts(_NUM_CHAR_CLASSES) + characters.mapped(
        _classify_char, np.uint8
    )
    char_counts = np.bincount(
        char_bins, minlength=num_texts * _NUM_CHAR_CLASSES
    ).reshape(num_texts, -1)

    hashes, lengths, offsets = characters.words()
    text_ids = np.repeat(np.arange(num_texts), np.diff(offsets))
    length_bins = text_ids * len(_WORD_LENGTHS) + sum(
        lengths >= bound for bound in _WORD_LENGTHS[1:]
    )
    length_counts = np.bincount(
        length_bins, minlength=num_texts * len(_WORD_LENGTHS)
    ).reshape(num_texts, -1)
    adjacent_repeat_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = mix_hashes(mix_hashes(hashes[2:]) + hashes[1:-1]) + hashes[:-2]
    word_counts = np.column_stack(
        [
            length_counts,
            np.bincount(adjacent_repeat_ids, minlength=num_texts),
            _count_repeated_hashes(hashes, text_ids, num_texts),
            _count_repeated_hashes(
                trigram_hashes[in_same_text], text_ids[2:][in_same_text], num_texts
            ),
        ]
    )
    ratios = np.hstack(
        [
            char_counts / (characters.lengths[:, None] + _EXTRA_CHARACTERS),
            word_counts / (np.diff(offsets)[:, None] + _EXTRA_WORDS),
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios)])


@dataclass(frozen=True)
class Ranker:
    """Feature weights and an offset that places zero between the training winners and losers."""

    weights: np.ndarray
    offset: float

    def strengths(self, texts: pa.Array) -> pa.Array:
        """Return the Bradley-Terry strength of each text."""
        return pa.array(
            (extract_text_features(texts) * self.weights).sum(axis=1) - self.offset
        )


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray, ridge: float) -> Ranker:
    """Minimise the logistic loss on pairwise feature differences using Newton's method."""
    weights = np.zeros(NUM_FEATURES)
    differences = winners - losers
    if not len(differences):
        return Ranker(weights, 0.0)

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + ridge / 2 * candidate @ candidate
        )

    for _ in range(50):
        error_probs = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = ridge * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(NUM_FEATURES), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    midpoint = (
        np.quantile(winners @ weights, 0.02) + np.quantile(losers @ weights, 0.98)
    ) / 2
    return Ranker(weights, float(midpoint))


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 10_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``winner`` and ``loser`` pairs from at most ``max_examples`` labelled documents.

    Each document is paired with at least ``pairs_per_doc`` from the opposite class, if available.
    Those with ``label`` 0 lose. Rows with nulls are ignored; a single class yields no pairs.
    """
    valid_labels = (
        labels.select("doc_id", (F.col("label") != 0).alias("good")).dropna().distinct()
    )
    positives, negatives = (
        sample_rows_by_hash(valid_labels.where(condition), max_examples // 2, "doc_id")
        for condition in ("good", "NOT good")
    )
    pairs = {
        (
            positives[i % len(positives)].doc_id,
            negatives[(i + offset) % len(negatives)].doc_id,
        )
        for i in range(
            max(len(positives), len(negatives)) if positives and negatives else 0
        )
        for offset in range(pairs_per_doc)
    }
    return metadata_frame(
        labels.sparkSession, sorted(pairs), "winner bigint, loser bigint"
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 1e-7,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct pairs of ``winner`` and ``loser`` ids.

    Pairs with a null id or a missing document are ignored. Without pairs, all strengths are zero.
    Documents are deduplicated by id, keeping the text with the lowest hash.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    sampled_pairs = sample_rows_by_hash(distinct_pairs, max_pairs, "winner", "loser")
    pairs = np.array([tuple(pair) for pair in sampled_pairs], np.int64).reshape(-1, 2)
    sampled_ids = metadata_frame(
        docs.sparkSession, np.unique(pairs)[:, None].tolist(), "doc_id bigint"
    )
    features = map_texts(
        lambda batch: matrix_to_lists(extract_text_features(batch)),
        "text",
        "array<double>",
    )
    doc_features = docs.join(F.broadcast(sampled_ids), "doc_id").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), features.alias("features")
    )
    deduplicated = doc_features.groupBy("doc_id").agg(
        F.min_by("features", "text_hash").alias("features")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    ids = examples["doc_id"].to_numpy()
    matrix = lists_to_matrix(examples["features"], NUM_FEATURES)
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return fit_bradley_terry(matrix[winners], matrix[losers], ridge)


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column, based only on the full ``text``.

    Null text is treated as empty. Rows are scored independently, so duplicates are preserved and
    empty input gives empty output. An existing ``strength`` is overwritten; other columns are kept.
    """
    return docs.withColumn("strength", map_texts(ranker.strengths, "text", "double"))


class StrengthQuantiles:
    """The distribution of ``strength`` over all rows and over the rows labelled in ``labels``."""

    def __init__(self, ranked_docs: DataFrame, labels: DataFrame | None = None) -> None:
        bin_index = F.floor(F.col("strength") / _STEP)
        clamped_bin = F.greatest(
            F.lit(-_MAX_STEPS), F.least(F.lit(_MAX_STEPS), bin_index)
        )
        binned_docs = ranked_docs.select("doc_id", clamped_bin.alias("step"))
        if labels is None:
            binned_docs = binned_docs.withColumn("label", F.lit(None))
        else:
            min_labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
            binned_docs = binned_docs.join(min_labels, "doc_id", "left")
        counts = (
            F.count("*"),
            F.count_if(F.col("label") != 0),
            F.count_if(F.col("label") == 0),
        )
        histogram_rows = sorted(
            map(tuple, binned_docs.groupBy("step").agg(*counts).collect())
        )
        histogram = np.array(histogram_rows, np.int64).reshape(-1, 4)
        # Threshold interval i lies below the i-th non-empty bin; the last one lies above all bins.
        self._floors = np.append(-np.inf, (histogram[:, 0] + 1) * _STEP)
        self._ceilings = np.append(histogram[:, 0] * _STEP, np.inf)
        cum_total, cum_positives, cum_negatives = np.vstack(
            [[0, 0, 0], histogram[:, 1:].cumsum(axis=0)]
        ).T
        self._shares = cum_total / max(1, cum_total[-1])
        self._errors = cum_positives + cum_negatives[-1] - cum_negatives

    def _cuts(self) -> np.ndarray:
        return np.clip(0.0, self._floors, self._ceilings)

    def quantile(self, fraction: float) -> float:
        """Return a threshold with at most ``fraction`` of the rows below it; ties are not split."""
        return float(self._cuts()[np.searchsorted(self._shares, fraction, "right") - 1])

    def best_share(self) -> float:
        """Return the rejection rate with the fewest label errors, then the threshold nearest zero."""
        return float(self._shares[np.lexsort([np.abs(self._cuts()), self._errors])[0]])


def flag_low_quality(
    ranked_docs: DataFrame, threshold: float, score_at_threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``rejected`` (``strength`` below the threshold) and ``quality`` (0 to 1).

    A document exactly at the threshold is accepted and has quality ``score_at_threshold``.
    """
    log_odds = (
        F.col("strength")
        - threshold
        + math.log(score_at_threshold / (1 - score_at_threshold))
    )
    quality = 1 / (1 + F.exp(-log_odds))
    rejected = F.col("strength") < threshold
    clamped_quality = F.when(rejected, quality).otherwise(
        F.greatest(quality, F.lit(score_at_threshold))
    )
    return ranked_docs.withColumns({"quality": clamped_quality, "rejected": rejected})
