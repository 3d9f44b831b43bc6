"""A merge-on-read table whose upserts and deletes cost in proportion to the rows changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import union_by_name
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.versions import FULL, PATCH, VersionStore

COMPACTION_INTERVAL = 8
_PAGE_ROWS = 1000
_MAX_RANGES = 128


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching all non-null values of an integer ``column`` in a stored table.

    The predicate is a bounded number of ranges, so it may also match a few other values. Parquet
    checks the ranges against the min/max statistics of each file and page, which skips most of a
    table sorted by that column.
    """
    for shift_bits in range(0, 64, 6):
        bucket = F.shiftright(F.col(column).cast("long"), shift_bits)
        buckets = df.dropna(subset=column).groupBy(bucket)
        ranges = buckets.agg(F.min(column), F.max(column)).take(_MAX_RANGES + 1)
        if len(ranges) <= _MAX_RANGES:
            break
    predicates = [
        f"({column} >= {low} AND {column} <= {high})" for _, low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


class KeyedTable:
    """An immutable base snapshot plus patches, each sorted by ``sort_by`` (default: ``key``).

    Compaction is tiered, with ``fold`` as the fan-in. By default, every 8th patch compacts the
    previous 7, every 64th the previous 63, and so on. Both the number of live patches and the write
    amplification therefore grow logarithmically with the number of changes.
    """

    def __init__(
        self,
        root: Folder,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        fold: int = COMPACTION_INTERVAL,
    ):
        self.versions = VersionStore(root)
        self.key = list(key)
        self.order = list(sort_by or key)
        self.fold = fold

    def start_from(self, df: DataFrame) -> None:
        """Write the base snapshot, unless the table is already initialized."""
        if not self.versions.reached(0):
            self._publish(df, 0, FULL)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, applying ``prefilter`` to the base and patches before merging.

        If ``prefilter`` keeps a row, it must also keep every later upsert or delete of that row.
        """
        base, *patches = (prefilter(version.read()) for version in self.versions.live())
        if not patches:
            return base
        changed = self._newest(patches)
        unchanged = base.join(
            union_by_name(patches).select(*self.key), self.key, "left_anti"
        )
        return changed.filter("_kept").select(*base.columns).unionByName(unchanged)

    def change(
        self,
        upserts: DataFrame,
        removals: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Delete ``removals``, then apply ``upserts``, as a single new version."""
        patch = upserts.withColumn("_kept", F.lit(True))
        if removals is not None:
            patch = union_by_name([patch, removals.withColumn("_kept", F.lit(False))])
        live_versions = self.versions.live()
        number, span = number or live_versions[-1].number + 1, 1
        while number % (span * self.fold) == 0:
            span *= self.fold
        to_compact = [
            version for version in live_versions if version.number > number - span
        ]
        if to_compact:
            patch = self._newest([*(version.read() for version in to_compact), patch])
        self._publish(patch, number, PATCH)
        for version in to_compact:
            version.retire()

    def _newest(self, patches: Sequence[DataFrame]) -> DataFrame:
        layers = union_by_name(
            patch.withColumn("_layer", F.lit(n)) for n, patch in enumerate(patches)
        )
        latest_row = F.max_by(
            F.struct(*patches[0].columns), F.struct("_layer", "_kept")
        )
        return layers.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")

    def _publish(self, df: DataFrame, number: int, kind: str) -> None:
        writer = df.orderBy(*self.order).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        with self.versions.draft(number, kind) as folder:
            writer.mode("append").parquet(folder.path)
