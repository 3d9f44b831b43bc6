"""A minimal wrapper around the Hadoop FileSystem API, for any storage Spark can write to."""

from __future__ import annotations

from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI (scheme and absolute path), for use from any node."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self, folders_only: bool = False) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._location)
        matching = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        return sorted(entry.getPath().getName() for entry in matching)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic, even on object stores."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(content)


class OwnedFolder(Folder):
    """A folder created by this run, and therefore the only kind that the run may delete."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def discard(self) -> None:
        self._files.delete(self._location, True)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)
