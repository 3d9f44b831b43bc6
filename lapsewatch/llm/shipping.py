"""Distribute the library so tasks can import it on executors where it is not installed."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from lapsewatch.sinks.folders import OwnedFolder
from lapsewatch.sinks.scratch import get_checkpoint_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and add them via ``addPyFile``, unless already in an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = OwnedFolder(get_checkpoint_folder(spark), f"library-{uuid4().hex}")
    folder.discard_on_exit()
    folder.write(_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile((folder / _ARCHIVE_NAME).uri)
