"""Vectorized word tokenization and hashing for batches of texts.

A word is a lowercased run of letters, digits and combining marks. Punctuation and whitespace act
only as separators. Chinese and Japanese are written without spaces, so each ideograph and each
hiragana character is a separate word, following Unicode's default word boundaries (UAX #29).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# The rolling hash base and the mixing multiplier are odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LARGE_POWER_CACHE_SIZE = 1 << 21
# A process that only hashes small inputs caches 4 MB of powers instead of 32 MB.
_SMALL_POWER_CACHE_SIZE = 1 << 18
# Hashing uses about 30 bytes per code point, so limit the number of code points hashed at once.
_WINDOW = _LARGE_POWER_CACHE_SIZE - 2
# Inclusive code point ranges of the hiragana and ideograph blocks.
_UNSPACED_SCRIPT_RANGES = (
    (0x3041, 0x3096),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to its lowercase form if it is a word character, otherwise to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


@cache
def _get_cached_powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _get_powers(base: int, count: int) -> np.ndarray:
    for cache_size in (_SMALL_POWER_CACHE_SIZE, _LARGE_POWER_CACHE_SIZE):
        if count <= cache_size:
            return _get_cached_powers(base, cache_size)[:count]
    return np.full(count, base, np.uint64).cumprod()


@dataclass(frozen=True)
class HashedWords:
    """The words of a batch of texts, in order, as position-independent 64-bit hashes."""

    hashes: np.ndarray
    # Hashes of each word's first ``stem_letters`` characters; empty unless requested.
    stems: np.ndarray
    # The number of words in each text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stem_letters: int = 0) -> HashedWords:
        strings = texts.to_pylist()
        text_ends = np.cumsum([len(string) + 1 for string in strings])
        hashes = [np.empty(0, np.uint64)]
        stems = [np.empty(0, np.uint64)]
        cumulative_counts = np.zeros(len(strings), np.int64)
        for offset, code_points, starts, ends in _windows(" ".join(strings)):
            prefix_hashes = code_points * _get_powers(_HASH_BASE, len(code_points))
            np.cumsum(prefix_hashes, out=prefix_hashes)
            hashes.append(_compute_word_hashes(prefix_hashes, starts, ends))
            if stem_letters:
                stems.append(
                    _compute_word_hashes(
                        prefix_hashes, starts, np.minimum(ends, starts + stem_letters)
                    )
                )
            cumulative_counts += np.searchsorted(starts, text_ends - offset)
        return cls(
            np.concatenate(hashes),
            np.concatenate(stems),
            np.diff(cumulative_counts, prepend=0),
        )


def _windows(text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks that never split a word, as (offset, padded code points, word starts, ends)."""
    offset, size = 0, _WINDOW
    while offset < len(text):
        padded = f" {text[offset : offset + size]} ".encode("utf-32-le")
        code_points = _build_case_fold_table().take(np.frombuffer(padded, np.uint32))
        starts, ends = _find_word_bounds(code_points)
        consumed = size
        if code_points[-2] and offset + size < len(text):
            # The last word may be truncated, so defer it to the next window.
            consumed = int(starts[-1]) - 1
            starts = starts[:-1]
            ends = ends[:-1]
        if consumed:
            yield offset, code_points, starts, ends
        offset = offset + consumed
        size = _WINDOW if consumed else 2 * size


def _find_word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_char = code_points != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    candidate_indices = np.flatnonzero(code_points >= _UNSPACED_SCRIPT_RANGES[0][0])
    candidates = code_points[candidate_indices]
    unspaced_indices = candidate_indices[
        np.any(
            [
                (first <= candidates) & (candidates <= last)
                for first, last in _UNSPACED_SCRIPT_RANGES
            ],
            axis=0,
        )
    ]
    splits = np.union1d(unspaced_indices, unspaced_indices + 1)
    # A split inside a run of word characters both ends one word and starts the next.
    splits = np.repeat(splits[is_word_char[splits - 1] & is_word_char[splits]], 2)
    boundaries = np.insert(boundaries, np.searchsorted(boundaries, splits), splits)
    return boundaries[::2], boundaries[1::2]


def _compute_word_hashes(
    prefix_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    inverse_powers = _get_powers(pow(_HASH_BASE, -1, 1 << 64), len(prefix_hashes))
    raw_hashes = (prefix_hashes[ends - 1] - prefix_hashes[starts - 1]) * inverse_powers[
        starts
    ]
    mixed = (raw_hashes ^ (raw_hashes >> np.uint64(31))) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
