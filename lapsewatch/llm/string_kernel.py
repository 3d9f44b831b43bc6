"""The blended-spectrum presence kernel between texts and a fixed set of landmarks.

A text's *spectrum* is the set of its byte n-grams of length one to four, after lowercasing and
removing digits and ASCII punctuation. The kernel of two texts is the number of shared n-grams
divided by the geometric mean of their spectrum sizes (Ionescu, Popescu and Cahill,
"String kernels for native language identification", 2016).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lapsewatch.llm.batches import segment_ids, segment_positions, run_start_mask

# N-grams found in at least this many landmarks go in a dense matrix, the rest in a sparse one.
_DENSE_THRESHOLD = 6
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def ngram_spectrum(text: str) -> np.ndarray:
    """Return the distinct byte n-grams, encoded as big-endian integers, in ascending order."""
    letters = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    data = letters[run_start_mask(letters) | (letters != ord(" "))].tobytes() + b"   "
    ngrams = np.ndarray(len(data) - 3, ">u4", data, strides=(1,)).astype(np.uint32)
    ngrams.sort()
    # Padding makes every shorter n-gram a prefix of a longer one, and shifting preserves order.
    by_length = []
    for _ in range(4):
        by_length.append(ngrams[run_start_mask(ngrams)])
        ngrams = by_length[-1] >> 8
    return np.concatenate(by_length[::-1])


class LandmarkKernel:
    """Presence matrix of the landmarks, with one row per distinct n-gram across all of them."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        sizes = np.array([len(spectrum) for spectrum in landmarks])
        self._scales = 1 / np.sqrt(sizes)
        self._grams, ngram_ids, doc_freq = np.unique(
            np.concatenate(landmarks), return_inverse=True, return_counts=True
        )
        landmark_ids = segment_ids(sizes)
        is_dense = doc_freq >= _DENSE_THRESHOLD

        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), len(sizes)), np.float32)
        self._dense[
            self._dense_row[ngram_ids[is_dense[ngram_ids]]],
            landmark_ids[is_dense[ngram_ids]],
        ] = 1

        is_sparse = ~is_dense[ngram_ids]
        self._sparse_landmarks = landmark_ids[is_sparse][
            np.argsort(ngram_ids[is_sparse], kind="stable")
        ]
        self._sparse_lengths = np.where(is_dense, 0, doc_freq)
        self._sparse_starts = np.cumsum(self._sparse_lengths) - self._sparse_lengths

    def __len__(self) -> int:
        return len(self._scales)

    def against(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the spectrum-by-landmark kernel matrix as a product of presence matrices."""
        sizes = np.array([len(spectrum) for spectrum in spectra])
        ngrams = np.concatenate(spectra)
        ngram_ids = np.minimum(
            np.searchsorted(self._grams, ngrams), len(self._grams) - 1
        )
        in_vocab = self._grams[ngram_ids] == ngrams
        text_ids = segment_ids(sizes)[in_vocab]
        ngram_ids = ngram_ids[in_vocab]

        dense_rows = self._dense_row[ngram_ids]
        is_dense = dense_rows >= 0
        presence = np.zeros((len(sizes), len(self._dense)), np.float32)
        presence[text_ids[is_dense], dense_rows[is_dense]] = 1
        sparse_counts = self._sparse_product(
            text_ids[~is_dense], ngram_ids[~is_dense], sizes
        )
        shared_counts = presence @ self._dense + sparse_counts
        return shared_counts * self._scales / np.sqrt(sizes)[:, None]

    def _sparse_product(
        self, text_ids: np.ndarray, ngram_ids: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        lengths = self._sparse_lengths[ngram_ids]
        entries = np.repeat(
            self._sparse_starts[ngram_ids], lengths
        ) + segment_positions(lengths)
        flat_indices = (
            np.repeat(text_ids * len(self), lengths) + self._sparse_landmarks[entries]
        )
        return np.bincount(flat_indices, minlength=len(sizes) * len(self)).reshape(
            len(sizes), len(self)
        )
