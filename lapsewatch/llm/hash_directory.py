"""The directory of an extendible hash index (Fagin et al., "Extendible hashing", 1979).

A key's leading ``depth`` bits select a slot, and each slot points to a bucket. A bucket whose local
depth is below the global depth spans several adjacent slots, so every bucket covers one contiguous
key range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60
# A million slots take 4 MB. Buckets that still overflow at this depth may exceed their capacity.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashDirectory:
    """A mapping from slots to bucket IDs. Buckets are numbered in key order."""

    slots: np.ndarray

    @classmethod
    def grown(
        cls,
        prefix_bytes: np.ndarray,
        capacity: float,
        start: HashDirectory | None = None,
    ) -> HashDirectory:
        """Split the buckets of ``start`` (by default a single bucket) until none exceeds ``capacity``.

        ``prefix_bytes`` is a histogram of bytes per fixed-length key prefix. Buckets are never split
        beyond that prefix length. Splitting a single-slot bucket first doubles the directory.
        """
        # Mark the first slot of each bucket.
        is_start = np.diff(start.slots if start else [0], prepend=-1) > 0
        while True:
            starts = np.flatnonzero(is_start)
            widths = np.diff(starts, append=len(is_start))
            prefixes_per_slot = len(prefix_bytes) // len(is_start)
            bucket_sizes = np.add.reduceat(prefix_bytes, starts * prefixes_per_slot)
            needs_split = (bucket_sizes > capacity) & (widths * prefixes_per_slot > 1)
            if not needs_split.any():
                return cls(np.cumsum(is_start, dtype=np.int32) - 1)
            if (widths[needs_split] == 1).any():
                is_start = np.column_stack([is_start, np.zeros_like(is_start)]).ravel()
            else:
                is_start[starts[needs_split] + widths[needs_split] // 2] = True

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> int:
        return int(self.slots[-1]) + 1

    def local_depths(self) -> np.ndarray:
        """Return each bucket's local depth: the number of leading bits shared by all its keys."""
        return self.depth - np.log2(np.bincount(self.slots)).astype(np.int32)

    @classmethod
    def from_local_depths(cls, depths: np.ndarray) -> HashDirectory:
        return cls(
            np.repeat(
                np.arange(len(depths), dtype=np.int32), 1 << (depths.max() - depths)
            )
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> (KEY_BITS - self.depth)]
