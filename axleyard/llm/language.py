"""Language identification by kernel ridge regression on a string kernel.

The kernel is the cosine similarity of two texts' character n-gram sets, for all lengths up to a
limit (a binary blended spectrum kernel). Each language is fitted one-vs-rest on the kernel
values at a few *landmark* texts, which is the Nyström approximation.
"""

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
    lengths_to_offsets,
    iter_slices,
)
from axleyard.llm.sampling import sample_texts
from axleyard.scaling.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 15
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 128


def _normalize_letter(character: str) -> int:
    """Return the lowercase code point of a letter or mark; map anything else to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def compute_ngram_presence(characters: CodePointBatch) -> np.ndarray:
    """Return a boolean matrix of hashed n-grams, one row per text. N-grams never span words."""
    letters = characters.mapped(_normalize_letter, np.uint32)
    in_word = letters != ord(" ")
    row_starts = characters.row_starts(1 << _NGRAM_HASH_BITS)
    presence = np.zeros(len(characters.lengths) << _NGRAM_HASH_BITS, bool)
    unigram_hashes = ngram_hashes = letters * _NGRAM_HASH_MULTIPLIER
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            prefix_hashes = np.roll(np.where(in_word, ngram_hashes, unigram_hashes), 1)
            ngram_hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + letters
            ) * _NGRAM_HASH_MULTIPLIER
        presence[row_starts + (ngram_hashes >> (32 - _NGRAM_HASH_BITS))] = True
    return presence.reshape(len(characters.lengths), -1)


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    """L2-normalize rows so that their dot products equal the kernel values."""
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return presence / np.sqrt(ngram_counts)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and n-gram weights (landmark vectors times regression coefficients)."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the highest-scoring language and its score for each text."""
        characters = CodePointBatch(texts)
        class_scores = (
            _normalize_rows(compute_ngram_presence(characters)) @ self.weights
        )
        is_letter = characters.mapped(str.isalpha, np.bool_)
        has_letter = np.logical_or.reduceat(
            is_letter, lengths_to_offsets(characters.lengths)[:-1]
        )
        top_language = np.array(self.languages, object)[class_scores.argmax(axis=1)]
        score = (
            class_scores.max(axis=1).astype(np.float64).clip(0, 1).round(4) * has_letter
        )
        language = pa.array(
            np.where(has_letter, top_language, UNDETERMINED), pa.string()
        )
        return pa.StructArray.from_arrays(
            [language, pa.array(score)], ["lang", "score"]
        )


class _LandmarkKernel:
    """Computes kernel values against the landmarks, which are bit-packed for task serialization."""

    def __init__(self, landmarks: pa.Array) -> None:
        matrices = [
            compute_ngram_presence(CodePointBatch(batch))
            for batch in iter_slices(landmarks, _TEXT_BATCH_SIZE)
        ]
        self._packed = np.packbits(np.vstack(matrices), axis=1)
        self._unpacked = None

    def landmarks(self) -> np.ndarray:
        return _normalize_rows(np.unpackbits(self._packed, axis=1))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._unpacked is None:
            self._unpacked = self.landmarks()
        return matrix_to_lists(
            _normalize_rows(compute_ngram_presence(CodePointBatch(texts)))
            @ self._unpacked.T
        )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model on up to ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and the language as ``label``. Rows with nulls are ignored, and
    duplicates count once. Allow a few dozen landmarks per language. Without labels, the model
    predicts every text as undetermined.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(sample_texts(docs, labels, max_examples, max_bytes))
        landmark_rows = (
            sample.orderBy("place")
            .limit(num_landmarks)
            .select(F.make_valid_utf8("text"))
        )
        landmarks = landmark_rows.toArrow().column(0).combine_chunks()
        if not len(landmarks):
            return LanguageModel(
                (UNDETERMINED,), np.zeros((1 << _NGRAM_HASH_BITS, 1), np.float32)
            )
        kernel = _LandmarkKernel(landmarks)
        kernel_values = map_texts(
            kernel, "text", "array<float>", _TEXT_BATCH_SIZE
        ).alias("values")
        examples = (
            sample.select("place", "label", kernel_values).toArrow().sort_by("place")
        )
    languages, class_indices = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    kernel_matrix = lists_to_matrix(examples["values"], len(landmarks)).astype(
        np.float64
    )
    landmark_gram = kernel_matrix[: len(landmarks)] + 1e-4 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(
        kernel_matrix.T @ kernel_matrix + ridge * landmark_gram,
        kernel_matrix.T @ np.eye(len(languages))[class_indices],
    )
    return LanguageModel(
        tuple(languages), kernel.landmarks().T @ np.float32(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), based only on the full ``text``.

    Null texts and texts without letters get 'und' with score 0. Ties are broken alphabetically.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with these two names are overwritten; all others are kept.
    """
    prediction = map_texts(
        model.predict, "text", "struct<lang: string, score: double>", _TEXT_BATCH_SIZE
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )
