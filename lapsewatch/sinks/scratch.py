"""Temporary tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from os import PathLike
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import is_local
from lapsewatch.sinks.folders import Folder, OwnedFolder

# A job's output location; None means a new folder under the shared checkpoint folder.
OutputPath = str | PathLike[str] | None

_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def resolve_output_folder(
    spark: SparkSession, target: OutputPath, prefix: str
) -> Folder:
    """Return ``target`` if given, otherwise a unique folder whose name starts with ``prefix``."""
    if target is not None:
        return Folder(spark, target)
    return get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary tables created in the ``with`` block on exit. Streaming jobs need this."""
    folders: list[OwnedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.discard()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a shared folder that is deleted when its scratch scope or the application ends."""
    folder = OwnedFolder(get_checkpoint_folder(spark), f"scratch-{uuid4().hex}")
    if (scope := _scratch_scope.get()) is None:
        folder.discard_on_exit()
    else:
        scope.append(folder)
    return folder


def materialized(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for choosing broadcast joins. The table is deleted when its scratch scope or the
    application ends.
    """
    spark = reader or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder.path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialized`, but also count rows (matching ``where``, if given) in one pass."""
    observation = Observation()
    count = F.count("*") if where is None else F.count_if(where)
    materialized_df = materialized(rows.observe(observation, count.alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialized, build_df())
