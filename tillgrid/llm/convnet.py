"""A small byte-level convolutional text classifier and its training loop, implemented in NumPy.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, global max
pooling and a hidden layer. The hidden activations are then mean- and max-pooled across chunks to produce one
probability. Max pooling discards frequency information, so bytes that repeat earlier content in their chunk are
replaced with a dedicated token, whose embedding is learned like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillgrid.llm.words import generate_odd_multipliers

CHUNK, OVERLAP = 256, 16
EMBEDDING, WIDTH, FILTERS, HIDDEN = 4, 4, 24, 16

# Special token ids, following the 256 byte values.
PADDING, REPEAT = 256, 257

_CHUNKS_PER_BATCH = 16
# Each multiplier doubles the span that a hash covers, so 16-byte spans are compared.
_SPAN_HASH_MULTIPLIERS = generate_odd_multipliers(4)
_SPAN_BYTES = 2 ** len(_SPAN_HASH_MULTIPLIERS)


def split_into_chunks(text: str) -> np.ndarray:
    """Split UTF-8 bytes into rows of length ``CHUNK``. The last row is end-aligned, so only short texts are padded."""
    token_ids = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    if len(token_ids) < CHUNK:
        _mask_repeated_spans(token_ids[None])
        return np.pad(token_ids, (0, CHUNK - len(token_ids)), constant_values=PADDING)[
            None
        ]
    starts = np.append(
        np.arange(0, len(token_ids) - CHUNK, CHUNK - OVERLAP), len(token_ids) - CHUNK
    )
    chunks = sliding_window_view(token_ids, CHUNK)[starts]
    for batch in _batch_chunks(chunks):
        _mask_repeated_spans(batch)
    return chunks


def _mask_repeated_spans(chunks: np.ndarray) -> None:
    """Mask the middle byte of each span seen earlier in its row, in place. The filters still see every distinct window."""
    hashes = chunks.astype(np.uint64)
    for level, multiplier in enumerate(_SPAN_HASH_MULTIPLIERS):
        hashes = hashes[:, : -(2**level)] * multiplier + hashes[:, 2**level :]
    # Packing the position into the low bits sorts each span directly after its previous occurrence.
    sorted_keys = np.sort(hashes * CHUNK + np.arange(hashes.shape[1], dtype=np.uint64))
    rows, previous_indices = np.nonzero(
        (sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) < CHUNK
    )
    chunks[rows, sorted_keys[rows, previous_indices + 1] % CHUNK + _SPAN_BYTES // 2] = (
        REPEAT
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]


class ByteConvNet(NamedTuple):
    """Model weights by layer. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Initialise random weights with a zero output layer, so that every text has probability 0.5."""
        hidden = rng.normal(size=(FILTERS, HIDDEN)) / np.sqrt(FILTERS)
        embedding = rng.normal(size=(REPEAT + 1, EMBEDDING)) / 2
        # Only a filter's maximum receives a gradient, so initialise REPEAT large enough to be the maximum for some.
        embedding[REPEAT] = 2
        layers = (
            embedding,
            rng.normal(size=(FILTERS, WIDTH * EMBEDDING)) / np.sqrt(WIDTH * EMBEDDING),
            hidden,
            # Max-pooled values start near 1. Offset them with the bias to keep the hidden units from saturating.
            -hidden.sum(axis=0),
            np.zeros(2 * HIDDEN),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def probability(self, chunks: np.ndarray) -> float:
        pooled = np.concatenate(
            [self._responses(batch).max(axis=2) for batch in _batch_chunks(chunks)]
        )
        return self._combine(pooled)[2]

    def gradient(self, chunks: np.ndarray, label: float) -> ByteConvNet:
        """Compute the log loss gradient for one text, backpropagating only through each filter's argmax window."""
        max_positions = np.concatenate(
            [self._responses(batch).argmax(axis=2) for batch in _batch_chunks(chunks)]
        )
        token_ids = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(WIDTH),
        ]
        windows = self.embedding.take(token_ids, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        pooled = np.einsum("cfw,fw->cf", windows, self.filters)
        activations, text_features, probability = self._combine(pooled)

        error = probability - label
        grad_activations = np.tile(
            error * self.output[:HIDDEN] / len(chunks), (len(chunks), 1)
        )
        grad_activations[activations.argmax(axis=0), np.arange(HIDDEN)] += (
            error * self.output[HIDDEN:]
        )
        grad_preactivations = grad_activations * (1 - activations * activations)
        grad_pooled = grad_preactivations @ self.hidden.T
        flat_indices = token_ids[..., None].astype(np.intp) * EMBEDDING + np.arange(
            EMBEDDING
        )
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled[:, :, None] * self.filters).ravel(),
            self.embedding.size,
        )
        return ByteConvNet(
            grad_embedding.reshape(self.embedding.shape),
            np.einsum("cf,cfw->fw", grad_pooled, windows),
            pooled.T @ grad_preactivations,
            grad_preactivations.sum(axis=0),
            error * text_features,
            np.array([error]),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by chunk, filter and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = np.ascontiguousarray(
            sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
        )
        return self.filters @ windows.transpose(0, 2, 1)

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        text_features = np.concatenate(
            [activations.mean(axis=0), activations.max(axis=0)]
        )
        logit = float(text_features @ self.output + self.output_bias[0])
        return activations, text_features, float(1 + np.tanh(logit / 2)) / 2


def train(
    texts: Sequence[str],
    labels: Sequence[float],
    steps: int,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network by minimising log loss with Adam. Return an untrained network if ``texts`` is empty.

    Batches use class-balanced sampling so that the minority class is learned too. The output bias is then adjusted
    to restore the true class prior.
    """
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(rng)
    if not texts:
        return network
    classes = np.rint(labels).astype(np.intp)
    class_counts = np.bincount(classes, minlength=2)
    sampling_probs = 1 / (class_counts[classes] * np.count_nonzero(class_counts))
    first_moments, second_moments = (
        [np.zeros(layer.shape) for layer in network] for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(len(texts), (steps, batch_size), p=sampling_probs), 1
    ):
        gradients = [
            network.gradient(split_into_chunks(texts[index]), labels[index])
            for index in batch
        ]
        # Warm up the learning rate over roughly the first 10% of steps, then decay it linearly towards 0.
        step_size = learning_rate * min(10 * step / steps, 1 - (step - 1) / steps)
        for layer, first_moment, second_moment, *sample_gradients in zip(
            network, first_moments, second_moments, *gradients, strict=True
        ):
            gradient = np.mean(sample_gradients, axis=0)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            layer -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    network.output_bias[0] += np.log((class_counts[1] + 1) / (class_counts[0] + 1))
    return network
