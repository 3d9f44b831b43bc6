"""Read the change feed as a stream and run checkpointed streaming jobs.

No job sets a watermark, so changes can arrive arbitrarily late without being dropped. State
therefore grows with the feed and is stored in RocksDB, backed by the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.session import overridden, task_count
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.scratch import materialized, scratch_scope
from lapsewatch.sinks.versions import VersionStore
from lapsewatch.sources.schemas import CHANGE_FEED_TABLE, SCHEMAS
from lapsewatch.sources.tables import table_path

FeedFolder = str | PathLike[str]

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning options for a streaming job.

    With a trigger ``interval``, such as ``"1 minute"``, the job runs until stopped; without one, it
    processes the available data and returns. ``state_partitions`` is fixed by the job's first run
    and defaults to a value based on the cluster size.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    state_partitions: int | None = None


def read_feed(spark: SparkSession, source: FeedFolder, options: Pace) -> DataFrame:
    """Read the raw change feed as a stream, including duplicate deliveries."""
    feed = Folder(spark, table_path(source, CHANGE_FEED_TABLE))
    if not feed.exists():
        raise FileNotFoundError(f"there is no change feed at {feed.path}")
    # Use a glob so that the path can be either a single file or a folder that receives new files.
    pattern = f"{source}/{{{CHANGE_FEED_TABLE}.parquet}}"
    # By default, Spark skips files more than a week older than the newest file it has seen.
    read_options = {
        "maxFilesPerTrigger": options.files_per_batch,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(SCHEMAS[CHANGE_FEED_TABLE])
        .options(**read_options)
        .parquet(pattern)
    )


def create_empty_feed(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the feed schema, used to initialize a job's tables."""
    return spark.createDataFrame([], SCHEMAS[CHANGE_FEED_TABLE]).limit(0)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Emit each ``change_id`` once, in the first micro-batch that contains it, however late.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    redelivered change does not overload a task. ``current_timestamp`` is constant within a
    micro-batch, so a change is new if its minimum and maximum batch times are equal.
    """
    aggregations = (
        F.max(name).alias(name) for name in changes.columns if name != "change_id"
    )
    return (
        changes.withColumn("batch_time", F.current_timestamp())
        .groupBy("change_id")
        .agg(
            *aggregations, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        .filter("is_new")
        .drop("is_new")
    )


def _run_stream(writer: DataStreamWriter, job_folder: Folder, options: Pace) -> None:
    """Start or resume the query checkpointed in ``job_folder`` and wait for it to terminate."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    partitions = str(options.state_partitions or task_count(job_folder.spark))
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", (job_folder / "checkpoint").path
    )
    with overridden(
        job_folder.spark,
        {**STATE_STORE_CONF, "spark.sql.shuffle.partitions": partitions},
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    updates: DataFrame,
    job_folder: Folder,
    options: Pace,
    sink: VersionStore,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream, calling ``process_batch(batch, version)`` for each micro-batch.

    The callback must finish by publishing that version to ``sink``. A batch replayed after a
    restart is skipped if its version is already published. Version 0 is reserved for the initial
    state. Each batch is materialized and read back in the caller's session, because the stream's
    own session disables adaptive query execution and therefore skew join handling.
    """

    def process_idempotently(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Fully consume even a skipped batch, or Spark's state store would miss its updates.
            materialized_df = materialized(batch, reader=job_folder.spark)
            if not sink.reached(batch_id + 1):
                process_batch(materialized_df, batch_id + 1)

    if sink.reached(1) and not (job_folder / "checkpoint").exists():
        raise FileNotFoundError(
            f"{job_folder.path} has results but has lost its checkpoint"
        )
    _run_stream(
        updates.writeStream.outputMode("update").foreachBatch(process_idempotently),
        job_folder,
        options,
    )
