"""A small byte-level convolutional network and its training loop.

The network applies a byte embedding, a 1D convolution, max-over-time pooling and one hidden layer
to produce a logit per chunk (based on Kim, "Convolutional neural networks for sentence
classification", 2014).

Max pooling cannot detect repetition, which is common in low-quality text. A learned repeat
embedding (``echo_vector``) is therefore added wherever a byte starts a recently seen n-gram.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.batches import segment_ids, segment_positions
from lapsewatch.llm.training import sigmoid

CHUNK_BYTES = 288
# Chunks overlap by more than the filter width, so every window is fully contained in some chunk.
CHUNK_STRIDE = 256
FILTER_WIDTH = 12
_NUM_CHANNELS = 4
_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
_INITIAL_LEARNING_RATE = 0.01
_REPEAT_MATCH_BYTES = 4
_REPEAT_WINDOW_BYTES = 24
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
# Inference batch size, small enough for the activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into overlapping chunks. Return the chunks and the chunk count per text.

    The last chunk is aligned with the end of the text, so only texts shorter than one chunk are
    padded. Empty texts produce no chunks.
    """
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = np.where(lengths > 0, 1 - (-max_starts // CHUNK_STRIDE), 0)
    text_ids = segment_ids(counts)
    starts = offsets[text_ids] + np.minimum(
        segment_positions(counts) * CHUNK_STRIDE, max_starts[text_ids]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_indices = np.flatnonzero(lengths[text_ids] < CHUNK_BYTES)
    padding_mask = np.arange(CHUNK_BYTES) >= lengths[text_ids[short_indices], None]
    chunks[short_indices] = np.where(padding_mask, _PADDING_BYTE, chunks[short_indices])
    return chunks, counts


def encode_chunks(chunks: np.ndarray) -> np.ndarray:
    """Encode bytes as token IDs, adding 256 where a byte starts a recently seen n-gram."""
    shape = len(chunks), CHUNK_BYTES - _REPEAT_MATCH_BYTES + 1
    ngrams = np.ndarray(
        shape, np.uint32, np.ascontiguousarray(chunks), strides=(CHUNK_BYTES, 1)
    )
    ngrams = np.ascontiguousarray(ngrams.T)
    is_repeat = np.zeros((CHUNK_BYTES, len(chunks)), bool)
    for lag in range(1, _REPEAT_WINDOW_BYTES + 1):
        is_repeat[lag : len(ngrams)] |= ngrams[lag:] == ngrams[:-lag]
    return chunks + np.uint16(256) * (is_repeat.T & (chunks != _PADDING_BYTE))


@dataclass(frozen=True)
class ByteNetwork:
    """The network's weights. Also used to hold their gradients."""

    byte_vectors: np.ndarray
    echo_vector: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, logit: float = 0.0) -> ByteNetwork:
        """Initialize random weights, with an output layer that returns ``logit`` for any chunk."""
        fan_in = FILTER_WIDTH * _NUM_CHANNELS
        weights = (
            rng.normal(0, 0.3, (256, _NUM_CHANNELS)),
            np.full(_NUM_CHANNELS, 0.5),
            rng.normal(0, fan_in**-0.5, (fan_in, _NUM_FILTERS)),
            np.zeros(_NUM_FILTERS),
            rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_SIZE)),
            np.zeros(_HIDDEN_SIZE),
            np.zeros(_HIDDEN_SIZE),
            np.full(1, logit),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weight.ravel() for weight in vars(self).values()])

    def with_flat(self, flat_weights: np.ndarray) -> ByteNetwork:
        """Return a network of the same shape from a weight vector ordered as in :meth:`flat`."""
        weights = list(vars(self).values())
        parts = np.split(
            flat_weights.astype(np.float32),
            np.cumsum([weight.size for weight in weights])[:-1],
        )
        return ByteNetwork(
            *(part.reshape(weight.shape) for part, weight in zip(parts, weights))
        )

    def logits(self, token_ids: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(token_ids), _NUM_FILTERS), np.float32)
        for start in range(0, len(token_ids), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(self._windows(token_ids[batch])).max(axis=0)
        return self._head(pooled)[-1]

    def gradient(
        self,
        token_ids: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> ByteNetwork:
        """Backpropagate the mean logistic loss through each filter's argmax window."""
        windows = self._windows(token_ids)
        responses = self._responses(windows)
        max_positions = responses.argmax(axis=0)
        chunk_indices = np.arange(len(token_ids))[:, None]
        features, hidden, logits = self._head(responses.max(axis=0))

        d_logits = (sigmoid(logits) - labels) * sample_weights / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden.T * (features > 0)
        d_embeddings = (d_pooled[:, :, None] * self.filters.T).reshape(
            -1, _NUM_CHANNELS
        )
        window_tokens = sliding_window_view(token_ids, FILTER_WIDTH, axis=1)[
            chunk_indices, max_positions
        ].ravel()
        d_embedding_table = np.column_stack(
            [np.bincount(window_tokens, channel, 512) for channel in d_embeddings.T]
        )
        return ByteNetwork(
            d_embedding_table[:256] + d_embedding_table[256:],
            d_embedding_table[256:].sum(axis=0),
            np.einsum("cfw,cf->wf", windows[max_positions, chunk_indices], d_pooled),
            d_pooled.sum(axis=0),
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings in each filter window, indexed by position and chunk."""
        embedding_table = np.concatenate(
            [self.byte_vectors, self.byte_vectors + self.echo_vector]
        )
        embeddings = embedding_table.take(token_ids, axis=0).reshape(len(token_ids), -1)
        windows = sliding_window_view(embeddings, len(self.filters), axis=1)[
            :, ::_NUM_CHANNELS
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        flat_responses = windows.reshape(-1, len(self.filters)) @ self.filters
        return flat_responses.reshape(*windows.shape[:2], _NUM_FILTERS)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return features, hidden, hidden @ self.output + self.output_bias


def train_network(
    network: ByteNetwork,
    chunks: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    batch_indices: np.ndarray,
    lr_scale: float = 1.0,
) -> ByteNetwork:
    """Run one Adam step per row of chunk indices in ``batch_indices``, with linear LR decay.

    Each chunk's loss is scaled by its ``sample_weights`` entry, and the learning rate by ``lr_scale``.
    """
    network = ByteNetwork(*astuple(network))
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step, batch in enumerate(batch_indices, start=1):
        gradient = network.gradient(
            encode_chunks(chunks[batch]), labels[batch], sample_weights[batch]
        )
        learning_rate = (
            lr_scale * _INITIAL_LEARNING_RATE * (1 - (step - 1) / len(batch_indices))
        )
        step_size = learning_rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, grad, m, v in zip(
            weights, vars(gradient).values(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
