"""Atomic versioned writes: each attempt has its own folder and is committed by a marker file.

Nothing is overwritten or renamed, so this is also safe on object stores. A table supports one
writer at a time. Once a version is published, the versions it replaces are *retired*: deleted if
the current application wrote them, and otherwise marked as superseded and listed by
:meth:`VersionStore.stale` for a retention job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from lapsewatch.sinks.folders import Folder, OwnedFolder

PUBLISHED = "_PUBLISHED"
SUPERSEDED = "_SUPERSEDED"
FULL, PATCH = "full", "patch"
_VERSION_NAME_PATTERN = re.compile(rf"v(\d{{10}})-({FULL}|{PATCH})-[0-9a-f]+")

# Versions published by this application and not yet retired, keyed by unique folder name.
_owned_versions: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    folder: Folder

    def read(self, table: str = "") -> DataFrame:
        """Read this version, or one ``table`` of a multi-table version."""
        return self.folder.spark.read.parquet(f"{self.folder.path}/{table}")

    def in_force(self) -> bool:
        return (self.folder / PUBLISHED).exists() and not (
            self.folder / SUPERSEDED
        ).exists()

    def retire(self) -> None:
        # Write the marker first, because deleting a folder is not atomic.
        self.folder.mark(SUPERSEDED)
        if owned_folder := _owned_versions.pop(self.folder.name, None):
            owned_folder.discard()


class VersionStore:
    """Numbered versions of one table, or of a set of tables that are committed together."""

    def __init__(self, root: Folder):
        self.root = root

    def _attempts(self) -> Iterator[Version]:
        for name in reversed(self.root.names()):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                yield Version(int(match[1]), match[2], self.root / name)

    def published(self) -> Iterator[Version]:
        """Iterate over published versions that have not been superseded, newest first."""
        return filter(Version.in_force, self._attempts())

    def latest(self) -> Version | None:
        return next(self.published(), None)

    def live(self) -> list[Version]:
        """Return the latest full version, followed by the patches published after it."""
        chain = []
        for version in self.published():
            chain.append(version)
            if version.kind == FULL:
                return chain[::-1]
        raise FileNotFoundError(f"nothing has been published in {self.root.path}")

    def current(self) -> Version:
        return self.live()[-1]

    def read_all(self) -> DataFrame:
        """Read all live versions of an append-only table."""
        return self.root.spark.read.parquet(
            *(version.folder.path for version in self.live())
        )

    def reached(self, number: int) -> bool:
        """Return whether the table is at version ``number`` or later, so a replay can skip it."""
        latest = self.latest()
        return latest is not None and latest.number >= number

    def stale(self) -> list[str]:
        """Return the paths of superseded versions and of attempts made obsolete by a later one."""
        if self.latest() is None:
            return []
        live = self.live()
        candidates = {
            v.folder.path for v in self._attempts() if v.number <= live[-1].number
        }
        return sorted(candidates - {version.folder.path for version in live})

    @contextmanager
    def draft(
        self, number: int | None = None, kind: str = FULL
    ) -> Iterator[OwnedFolder]:
        """Yield a new folder, published if the ``with`` block succeeds and deleted if it raises.

        Publishing a full version retires all previously published versions.
        """
        if number is None:
            latest = self.latest()
            number = 0 if latest is None else latest.number + 1
        folder = OwnedFolder(self.root, f"v{number:010d}-{kind}-{uuid4().hex[:12]}")
        try:
            yield folder
        except BaseException:
            folder.discard()
            raise
        superseded = list(self.published()) if kind == FULL else []
        folder.mark(PUBLISHED)
        _owned_versions[folder.name] = folder
        for version in superseded:
            version.retire()

    def publish(
        self, df: DataFrame, number: int | None = None, kind: str = FULL
    ) -> None:
        with self.draft(number, kind) as folder:
            df.write.mode("append").parquet(folder.path)

    def start_from(self, df: DataFrame) -> None:
        """Publish ``df`` as version 0, unless the table is already initialized."""
        if not self.reached(0):
            self.publish(df)


class DatedVersionStore:
    """A version store per date partition, so that a rerun replaces only its own partition."""

    def __init__(self, root: Folder, partition_column: str):
        self.root = root
        self._prefix = f"{partition_column}="

    def __getitem__(self, day: date) -> VersionStore:
        return VersionStore(self.root / f"{self._prefix}{day}")

    def current(self) -> dict[date, Version]:
        """Return the latest published version for each date that has one."""
        names = (name for name in self.root.names() if name.startswith(self._prefix))
        days = (date.fromisoformat(name.removeprefix(self._prefix)) for name in names)
        return {day: version for day in days if (version := self[day].latest())}


def stale_folders(root: Folder) -> Iterator[str]:
    """Yield the stale version paths of all tables at or under ``root``."""
    yield from VersionStore(root).stale()
    for name in root.names(folders_only=True):
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            yield from stale_folders(root / name)
