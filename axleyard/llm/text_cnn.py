"""A small convolutional classifier over hashed words (Kim, 2014), in NumPy.

Filters of several widths are convolved over the word embeddings, followed by k-max pooling and a
logistic output layer. The first embedding channels are fixed features that measure a word's
association with the positive label, so a few hundred training examples are enough. The remaining
channels are learned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Activations kept per filter. A single maximum can't distinguish one matching word from several.
POOLING_TOP_K = 3
FIXED_CHANNELS = 2
LEARNED_CHANNELS = 6

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_PADDING = _MAX_KERNEL_WIDTH + POOLING_TOP_K - 1
_WORD_BATCH_SIZE = 1 << 16
_TRAIN_BATCH_SIZE = 32
_EPOCHS = 3
_MIN_STEPS = 300
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-4
# One in this many positive examples gets an augmented copy with a single marker word.
_MARKER_DROPOUT_ONE_IN = 6


@dataclass
class TextCnn:
    """Model weights. Embedding 0 is all zeros, used for padding and out-of-vocabulary hashes."""

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def embedding_rows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return each text's embedding indices, padded so that a window starts at every word."""
        word_ids = self.hashes.get_indexer(hashes) + 1
        padding = np.zeros(_PADDING, np.int32)
        texts = np.split(word_ids.astype(np.int32), offsets[1:-1])
        return [np.concatenate([text, padding]) for text in texts]

    def strongest_windows(
        self, word_ids: np.ndarray, embeddings: np.ndarray
    ) -> np.ndarray:
        """Return the word ids of each filter's top ``POOLING_TOP_K`` windows, by rank and filter."""
        starts = []
        top_activations = []
        filter_ids = np.arange(len(self.filters))
        for offset in range(0, len(word_ids) - _MAX_KERNEL_WIDTH + 1, _WORD_BATCH_SIZE):
            vectors = embeddings.take(
                word_ids[offset : offset + _WORD_BATCH_SIZE + _MAX_KERNEL_WIDTH - 1],
                axis=0,
            )
            num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
            windows = np.hstack(
                [vectors[tap : tap + num_windows] for tap in range(_MAX_KERNEL_WIDTH)]
            )
            activations = self.filters.reshape(len(filter_ids), -1) @ windows.T
            for _ in range(POOLING_TOP_K):
                max_indices = activations.argmax(axis=1)
                starts.append(offset + max_indices)
                top_activations.append(activations[filter_ids, max_indices])
                activations[filter_ids, max_indices] = -np.inf
        ranking = np.argsort(-np.array(top_activations), axis=0, kind="stable")[
            :POOLING_TOP_K
        ]
        return word_ids[
            np.array(starts)[ranking, filter_ids, None] + np.arange(_MAX_KERNEL_WIDTH)
        ]

    def read_out(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's pooled activations and probability from its embedded windows."""
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(3, 4)) + self.filter_bias, 0
        )
        logits = (pooled * self.output).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.output_bias
        return pooled, 0.5 + 0.5 * np.tanh(logits / 2)

    def probabilities(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        texts = self.embedding_rows(hashes, offsets)
        top_word_ids = np.array(
            [self.strongest_windows(word_ids, self.embeddings) for word_ids in texts]
        )
        return self.read_out(self.embeddings[top_word_ids])[1]


def _compute_fixed_channels(
    neg_counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the fixed channels from each word's negative and positive document frequencies.

    The first is the posterior probability that the word is a marker (one of the few words that
    indicate the positive class) rather than a word whose positive rate is ``base_rate``. The second
    is its smoothed positive rate minus ``base_rate``.
    """
    neg_counts = np.maximum(neg_counts, 0)
    pos_counts = np.maximum(pos_counts, 0)
    marker_pos_rate = 0.97
    prior_log_odds = -6.0
    smoothing = 10
    log_odds = prior_log_odds + pos_counts * np.log(marker_pos_rate / base_rate)
    log_odds += neg_counts * np.log((1 - marker_pos_rate) / (1 - base_rate))
    excess_rate = (pos_counts + smoothing * base_rate) / (
        neg_counts + pos_counts + smoothing
    ) - base_rate
    return np.column_stack([0.5 + 0.5 * np.tanh(log_odds / 2), excess_rate])


def _keep_strongest_marker(word_ids: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    """Drop all marker words but the strongest, so the model learns one clear marker is enough."""
    marker_prob, excess_rate = embeddings[word_ids, :FIXED_CHANNELS].T
    keep_mask = marker_prob < 0.5
    keep_mask[(marker_prob * excess_rate).argmax()] = True
    return word_ids[keep_mask]


def _tap_mask() -> np.ndarray:
    """Return a mask that is 1 for taps within each filter's kernel width and 0 elsewhere."""
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(_MAX_KERNEL_WIDTH) < widths[:, None]).astype(np.float32)[
        :, :, None
    ]


def _init_model(hashes: np.ndarray, rng: np.random.Generator) -> TextCnn:
    num_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    num_channels = FIXED_CHANNELS + LEARNED_CHANNELS
    embeddings = 0.01 * rng.standard_normal((len(hashes) + 1, num_channels), np.float32)
    embeddings[0] = 0
    filters = (
        0.3
        * rng.standard_normal(
            (num_filters, _MAX_KERNEL_WIDTH, num_channels), np.float32
        )
        * _tap_mask()
    )
    biases = np.zeros(num_filters, np.float32)
    output = np.zeros((POOLING_TOP_K, num_filters), np.float32)
    return TextCnn(
        pd.Index(hashes), embeddings, filters, biases, output, np.array([-2.0])
    )


def _train_model(
    model: TextCnn,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    embeddings_by_label: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise logistic loss, using Adam for the layers and SGD for ``embeddings_by_label``."""
    weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    num_steps = max(_MIN_STEPS, _EPOCHS * len(texts) // _TRAIN_BATCH_SIZE)
    for step in range(1, num_steps + 1):
        batch = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        top_word_ids = np.array(
            [
                model.strongest_windows(texts[i], embeddings_by_label[labels[i]])
                for i in batch
            ]
        )
        windows = embeddings_by_label[labels[batch, None, None, None], top_word_ids]
        pooled, probabilities = model.read_out(windows)
        logit_grads = (probabilities - labels[batch]) / len(batch)
        conv_grads = logit_grads[:, None, None] * model.output * (pooled > 0)

        word_grads = conv_grads[..., None, None] * model.filters[:, :, FIXED_CHANNELS:]
        in_vocab = top_word_ids > 0
        for learned in embeddings_by_label[:, :, FIXED_CHANNELS:]:
            np.subtract.at(
                learned,
                top_word_ids[in_vocab],
                np.float32(_EMBEDDING_LEARNING_RATE * word_grads[in_vocab]),
            )

        filter_grads = np.einsum("erf,erftc->ftc", conv_grads, windows) * _tap_mask()
        output_grads = np.tensordot(logit_grads, pooled, 1)
        gradients = [
            filter_grads,
            conv_grads.sum(axis=(0, 1)),
            output_grads,
            logit_grads.sum(keepdims=True),
        ]
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            gradient += _WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weight -= _LEARNING_RATE * min(1, 2 * (1 - step / num_steps)) * update


def fit_text_cnn(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> TextCnn:
    """Train on texts labelled 0 or 1. Without examples, every text gets the same low score."""
    rng = np.random.default_rng(0)
    if not len(labels):
        return _init_model(hashes, rng)
    unique_per_text = [np.unique(text) for text in np.split(hashes, offsets[1:-1])]
    vocab, doc_freq = np.unique(np.concatenate(unique_per_text), return_counts=True)
    model = _init_model(vocab[doc_freq > 1], rng)
    texts = model.embedding_rows(hashes, offsets)
    counts = np.zeros((2, len(model.embeddings)))
    for word_ids, label in zip(texts, labels):
        counts[label, word_ids] += 1
    neg_counts, pos_counts = counts[:, 1:]
    base_rate = np.clip(
        pos_counts.sum() / max(1, neg_counts.sum() + pos_counts.sum()), 0.01, 0.9
    )

    # Use leave-one-out counts, one table per label, so each example is treated like unseen text.
    embeddings_by_label = np.array([model.embeddings, model.embeddings])
    embeddings_by_label[0, 1:, :FIXED_CHANNELS] = _compute_fixed_channels(
        neg_counts - 1, pos_counts, base_rate
    )
    embeddings_by_label[1, 1:, :FIXED_CHANNELS] = _compute_fixed_channels(
        neg_counts, pos_counts - 1, base_rate
    )
    augment_indices = np.flatnonzero(labels)[::_MARKER_DROPOUT_ONE_IN]
    augmented = [
        _keep_strongest_marker(texts[i], embeddings_by_label[1])
        for i in augment_indices
    ]
    _train_model(
        model,
        texts + augmented,
        np.append(labels, labels[augment_indices]),
        embeddings_by_label,
        rng,
    )
    model.embeddings[:] = embeddings_by_label[0]
    model.embeddings[1:, :FIXED_CHANNELS] = _compute_fixed_channels(
        neg_counts, pos_counts, base_rate
    )
    return model
