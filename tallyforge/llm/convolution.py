"""A convolutional text classifier (Kim, 2014) in NumPy.

A word's vector is the sum of the embeddings of its hash buckets. Filters of several widths are
convolved with the vectors, and k-max pooling passes each filter's top activations to a logistic
output unit. A predictive phrase therefore counts as much in a long text as in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyforge.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_start_mask,
)

_ADAM_BETAS = (0.9, 0.999)


class HashedTexts(NamedTuple):
    """Hash ``buckets`` with one row per word, and the offsets (``bounds``) delimiting each text."""

    buckets: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> HashedTexts:
        """Return the texts at the given row indices."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return HashedTexts(
            self.buckets[ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths),
        )


class TrainingConfig(NamedTuple):
    """Network architecture and training hyperparameters.

    buckets, dimensions: the number of rows and columns in the embedding table.
    widths, filters: the filter widths in words, and the number of filters per width.
    maxima: the k in k-max pooling (Kalchbrenner et al., 2014). Keeping more than one activation
        distinguishes an isolated word from sustained abuse.
    steps, batch, rate, decay: Adam's step count, batch size, learning rate and weight decay.
    doubt: the pseudocount that smooths each bucket's initial label mean toward the global mean.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    steps: int = 400
    batch: int = 32
    rate: float = 0.02
    decay: float = 0.3
    doubt: float = 8.0
    seed: int = 0


class Network(NamedTuple):
    """The classifier's weights.

    Each of the ``kernels`` is indexed by position, filter and dimension. ``biases`` and ``output``
    are indexed by width, pooling rank and filter.
    """

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def probabilities(self, texts: HashedTexts) -> np.ndarray:
        """Return each text's probability of label 1. A text with no words activates no filter."""
        return _ForwardPass(self, texts).probabilities

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embeddings."""
        return [*self.kernels, self.biases, self.output, self.intercept]


def fit_network(
    texts: HashedTexts, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Minimise the log loss with Adam on class-balanced mini-batches.

    If either class has no examples, the network predicts the smoothed label mean for every text.
    """
    rng = np.random.default_rng(config.seed)
    network = _init_network(texts, labels, config, rng)
    class_indices = [np.flatnonzero(labels < 0.5), np.flatnonzero(labels >= 0.5)]
    if not all(map(len, class_indices)):
        network.output[:] = 0
        network.intercept[:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        return network
    moments = [
        np.zeros((2, *weights.shape), np.float32) for weights in network.dense_weights()
    ]
    for step in range(1, config.steps + 1):
        rows = np.concatenate(
            [rng.choice(indices, config.batch // 2) for indices in class_indices]
        )
        buckets, bucket_grads, dense_grads = compute_gradients(
            network, texts.take(rows), labels[rows]
        )
        learning_rate = config.rate * min(1, 2 * (1 - (step - 1) / config.steps))
        for weights, gradient, moment in zip(
            network.dense_weights(), dense_grads, moments
        ):
            weights -= learning_rate * (
                _adam_step(moment, gradient, step) + config.decay * weights
            )
        # Plain SGD keeps rare words' embeddings small; Adam would let them overfit their texts.
        np.subtract.at(
            network.embeddings, buckets, learning_rate * config.batch * bucket_grads
        )
    return network


def compute_gradients(
    network: Network, texts: HashedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return bucket indices, their embedding gradients and dense gradients for mean log loss."""
    forward = _ForwardPass(network, texts)
    errors = (forward.probabilities - labels) / len(labels)
    pooled_grads = network.output[..., None] * errors * (forward.pooled > 0)
    kernel_grads = []
    input_positions = []
    vector_grads = []
    for kernel, grad, max_positions in zip(
        network.kernels, pooled_grads, forward.peaks
    ):
        positions = np.add.outer(np.arange(len(kernel)), max_positions)
        kernel_grads.append(
            np.einsum("mft,pmftd->pfd", grad, forward.vectors[positions])
        )
        input_positions.append(positions.ravel())
        vector_grads.append(
            np.einsum("mft,pfd->pmftd", grad, kernel).reshape(positions.size, -1)
        )
    position_to_word = np.full(len(forward.vectors), -1)
    position_to_word[forward.places] = np.arange(len(forward.places))
    word_indices = position_to_word[np.concatenate(input_positions)]
    word_grads = np.concatenate(vector_grads)[word_indices >= 0].astype(
        network.embeddings.dtype
    )
    return (
        texts.buckets[word_indices[word_indices >= 0]].ravel(),
        np.repeat(word_grads, texts.buckets.shape[1], axis=0),
        [
            *kernel_grads,
            pooled_grads.sum(axis=-1),
            forward.pooled @ errors,
            errors.sum(keepdims=True),
        ],
    )


class _ForwardPass:
    """A forward pass over concatenated texts, with zero padding between them."""

    def __init__(self, network: Network, texts: HashedTexts):
        padding = max(map(len, network.kernels))
        lengths = np.diff(texts.bounds)
        offsets = lengths_to_offsets(lengths + padding)
        size, (_, dimensions) = offsets[-1], network.embeddings.shape
        self.places = ranges(offsets[:-1], lengths)
        self.vectors = np.zeros((size + padding, dimensions), network.embeddings.dtype)
        self.vectors[self.places] = sum(
            network.embeddings.take(b, axis=0) for b in texts.buckets.T
        )
        padding_positions = ranges(
            offsets[1:] - padding, np.full(len(lengths), padding)
        )

        by_dimension = np.ascontiguousarray(self.vectors.T)
        top_activations = np.zeros((*network.biases.shape, len(lengths)))
        self.peaks = np.zeros(top_activations.shape, np.int64)
        for kernel, values, max_positions in zip(
            network.kernels, top_activations, self.peaks
        ):
            # Avoid matmul: its thread pool overhead outweighs the speedup here.
            activations = np.einsum("fd,dn->fn", kernel[0], by_dimension[:, :size])
            for shift, weights in enumerate(kernel[1:], 1):
                activations += np.einsum(
                    "fd,dn->fn", weights, by_dimension[:, shift : size + shift]
                )
            activations[:, padding_positions] = -np.inf
            for rank in range(len(values)):
                values[rank], max_positions[rank] = _pop_maxima(activations, offsets)
        self.pooled = np.maximum(top_activations + network.biases[..., None], 0)
        weighted = (network.output[..., None] * self.pooled).reshape(-1, len(lengths))
        self.probabilities = np.exp(
            -np.logaddexp(0, -sum(weighted) - network.intercept)
        )


def _pop_maxima(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max and first argmax per filter and text, masking those entries in place."""
    maxima = np.maximum.reduceat(activations, offsets[:-1], axis=1)
    max_indices = np.flatnonzero(
        activations == np.repeat(maxima, np.diff(offsets), axis=1)
    )
    row_starts = activations.shape[1] * np.arange(len(activations))[:, None]
    first_max_indices = max_indices[
        np.searchsorted(max_indices, row_starts + offsets[:-1])
    ]
    activations.put(first_max_indices, -np.inf)
    return maxima, first_max_indices - row_starts


def _init_network(
    texts: HashedTexts,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Network:
    """Initialise small random weights, with a warm start for words associated with label 1.

    Max pooling propagates gradients only to the words it selects, so a rare word in a long text
    might never be updated. The first embedding dimension is therefore initialised to each bucket's
    label association, and every filter gets a large weight on that dimension at one position.
    """

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    embeddings = sample_normal(0.01, config.buckets, config.dimensions)
    embeddings[:, 0] = _compute_label_association(texts, labels, config)
    filters = np.arange(config.filters)
    kernels = [
        sample_normal(0.1, width, len(filters), config.dimensions)
        for width in config.widths
    ]
    for kernel in kernels:
        kernel[filters % len(kernel), filters, 0] += 2
    thresholds = np.linspace(0, 1, len(filters), dtype=np.float32)
    biases = np.tile(-thresholds, (len(kernels), config.maxima, 1))
    output = np.full_like(biases, 8 / biases.size)
    return Network(embeddings, kernels, biases, output, np.full(1, -3, np.float32))


def _compute_label_association(
    texts: HashedTexts, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    doc_counts, residual_sums = np.zeros((2, config.buckets))
    for rows in np.array_split(
        np.arange(len(labels)), len(texts.buckets) // 500_000 + 1
    ):
        if not len(rows):
            continue
        chunk = texts.take(rows)
        keys = np.sort(
            rows[offsets_to_row_indices(chunk.bounds), None] * config.buckets
            + chunk.buckets,
            None,
        )
        doc_indices, buckets = np.divmod(keys[run_start_mask(keys)], config.buckets)
        doc_counts += np.bincount(buckets, minlength=config.buckets)
        residual_sums += np.bincount(
            buckets, labels[doc_indices] - labels.mean(), config.buckets
        )
    return residual_sums / (doc_counts + config.doubt)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update both moment estimates in place and return the step direction (Kingma and Ba)."""
    for moment, beta, value in zip(
        moments, _ADAM_BETAS, (gradient, gradient * gradient)
    ):
        moment += (1 - beta) * (value - moment)
    mean, mean_square = (
        moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return mean / (np.sqrt(mean_square) + 1e-8)
