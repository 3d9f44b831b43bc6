"""Split a feature weight table of any size for a join against every word in a corpus.

The *common* features are the hot keys of that join, so a bounded number of them are looked up
map-side. The rest go through a shuffle join, with a bounded-size bitmap filtering out most features
that have no weight beforehand. Neither bound affects the resulting sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.aggregates import top_by_weight_condition

# At most 8 MB for the weights and 16 MB for the bitmap.
MAX_COMMON_FEATURES = 1 << 19
_MAX_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class CommonWeights:
    """Map-side lookup: the sorted common ``features``, their weights, and a bitmap of the rest."""

    features: np.ndarray
    weights: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, weights_df: DataFrame, max_features: int) -> CommonWeights:
        """Build from a materialized table of ``feature``, nonzero ``weight`` and positive ``use``."""
        is_common = top_by_weight_condition(weights_df, "use", max_features)
        common_table = (
            weights_df.filter(is_common)
            .select("feature", "weight")
            .toArrow()
            .sort_by("feature")
        )
        # Append a maximum-value sentinel so that every binary search returns a valid index.
        features = np.append(common_table["feature"].to_numpy(), np.iinfo(np.int64).max)
        weights = np.append(common_table["weight"].to_numpy(), 0)
        return cls(features, weights, _build_bitmap(weights_df.filter(~is_common)))

    def look_up(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return common features' weights (0 for others) and a mask of others that may have one."""
        indices = np.searchsorted(self.features, features)
        is_common = self.features[indices] == features
        bit_indices = features % _bitmap_num_bits(len(self.bitmap))
        in_bitmap = (self.bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(
            bool
        )
        return np.where(is_common, self.weights[indices], 0), in_bitmap & ~is_common


def _bitmap_num_bits(num_words: int) -> int:
    """Return an odd bit count, so that every bit of a feature affects the modulo result."""
    return 64 * num_words - 3


def _build_bitmap(rare_df: DataFrame) -> np.ndarray:
    bitmap = np.zeros(min(rare_df.count() + 1, _MAX_BITMAP_WORDS), np.int64)
    bits_df = rare_df.select(
        F.pmod("feature", F.lit(_bitmap_num_bits(len(bitmap)))).alias("bit")
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    word_indices, word_values = (
        column.to_numpy() for column in words_df.toArrow().columns
    )
    bitmap[word_indices] = word_values
    return bitmap
