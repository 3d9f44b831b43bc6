"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a popcount range join.

*Embedding.* A fingerprint is split into segments whose popcounts are the coordinates of a point.
Flipping a bit moves the point by one step, so Manhattan distance is a lower bound on Hamming
distance. Each coordinate is unary-encoded in the bits of its own segment. Each bit then indicates
which side of one grid line the point is on, and Manhattan distance is the popcount of an XOR.

*Grids.* Points within distance d are separated by at most d grid lines. The lines are grouped into
bands, with one grid for each combination of d omitted bands. Two such points therefore share a
cell in at least one grid, and no neighbouring cells need to be searched.

*Skew handling.* Points are compared only within small cells. Points in an oversized cell are
reassigned at the next finer resolution, up to the last, whose cell size is bounded by
construction. No pair is missed, because both of its points are carried over together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.sinks.scratch import materialized, materialize_with_count

FINGERPRINT_BITS = 64
MAX_CELL_POINTS = 32
# The number of grids grows steeply with the distance: up to 120 at two bits, and 1,820 at four.
MAX_DISTANCE = 4


@dataclass(frozen=True)
class Resolution:
    """A popcount embedding and the set of grids that partition it."""

    segment_bits: int
    bands: int

    def point(self, fingerprint: Column) -> Column:
        """Embed a fingerprint as the unary-encoded popcounts of its segments."""

        def encode_segment(shift: int) -> Column:
            segment = F.shiftright(fingerprint, shift).bitwiseAND(
                (1 << self.segment_bits) - 1
            )
            unary_count = (
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.bit_count(segment)
                )
                - 1
            )
            return F.shiftleft(unary_count, shift)

        if self.segment_bits == 1:
            return fingerprint
        encoded_segments = map(
            encode_segment, range(0, FINGERPRINT_BITS, self.segment_bits)
        )
        return reduce(lambda acc, encoded: acc.bitwiseOR(encoded), encoded_segments)

    def grids(self, max_distance: int) -> Iterator[int]:
        """Yield each grid as a signed 64-bit mask of the grid lines it includes."""
        band_width = FINGERPRINT_BITS // self.bands
        band_masks = [
            ((1 << band_width) - 1) << shift
            for shift in range(0, FINGERPRINT_BITS, band_width)
        ]
        for selected_masks in combinations(band_masks, self.bands - max_distance):
            yield int.from_bytes(
                reduce(or_, selected_masks).to_bytes(8, "big"), "big", signed=True
            )


# At the finest resolution, a cell holds at most 16 ** max_distance fingerprints.
RESOLUTIONS = (Resolution(2, 4), Resolution(2, 8), Resolution(1, 16))


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    ``max_cell_points`` is the cell size above which a finer resolution is used. It affects
    performance only, not the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    pending_df, pair_dfs = fingerprints_df, []
    for resolution in (res for res in RESOLUTIONS if res.bands > max_distance):
        is_oversized = (F.col("points") > max_cell_points) & F.lit(
            resolution != RESOLUTIONS[-1]
        )
        cells_df = _assign_candidate_cells(pending_df, resolution, max_distance)
        candidates_df, oversized_count = materialize_with_count(cells_df, is_oversized)
        pair_dfs.append(
            _find_pairs_within_cells(candidates_df.filter(~is_oversized), max_distance)
        )
        if not oversized_count:
            break
        pending_df = materialized(
            candidates_df.filter(is_oversized).select("fingerprint").distinct()
        )
    return union_by_name(pair_dfs).distinct()


def _assign_candidate_cells(
    fingerprints_df: DataFrame, resolution: Resolution, max_distance: int
) -> DataFrame:
    """Assign each fingerprint to a cell in every grid, keeping only cells with ``points`` > 1."""
    grid_masks = F.array(
        *(F.lit(mask).cast("long") for mask in resolution.grids(max_distance))
    )
    cell_keys = ["grid", "cell"]
    cells_df = (
        fingerprints_df.select(
            "fingerprint", resolution.point(F.col("fingerprint")).alias("point")
        )
        .withColumn("grid", F.explode(grid_masks))
        .withColumn("cell", F.col("point").bitwiseAND(F.col("grid")))
    )
    cell_sizes_df = (
        cells_df.groupBy(*cell_keys)
        .agg(F.count("*").alias("points"))
        .filter("points > 1")
    )
    return skew_join(cells_df, cell_sizes_df, cell_keys)


def _find_pairs_within_cells(cells_df: DataFrame, max_distance: int) -> DataFrame:
    low_df = cells_df.selectExpr(
        "grid", "cell", "fingerprint AS low", "point AS low_point"
    )
    high_df = cells_df.selectExpr(
        "grid", "cell", "fingerprint AS high", "point AS high_point"
    )
    return (
        low_df.join(high_df, ["grid", "cell"])
        .filter(f"low < high AND bit_count(low_point ^ high_point) <= {max_distance}")
        .filter(f"bit_count(low ^ high) <= {max_distance}")
        .select("low", "high")
    )
