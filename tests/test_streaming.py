"""The final results must not depend on arrival order, batching or restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from lapsewatch import streaming
from lapsewatch.catalog import JOBS
from lapsewatch.session import overridden
from lapsewatch.sinks.keyed import KeyedTable
from lapsewatch.sources.schemas import BILLING_SCHEMAS, CHANGE_FEED_TABLE
from lapsewatch.streaming.alerts import find_replacements
from lapsewatch.streaming.feed import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    parse_ts,
    get_final_plan,
    rows_read_and_written,
    collect_tuples,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, state_partitions=2)


class FeedHarness:
    """Test harness with static source tables and an input folder for change feed files."""

    def __init__(self, folder):
        self.source = folder / "source"
        self.target = folder / "target"
        tables = generate_edge_case_tables(seed=3)
        for table in BILLING_SCHEMAS:
            write_table(self.source / f"{table}.parquet", table, tables[table])
        self.files = self.source / f"{CHANGE_FEED_TABLE}.parquet"
        self.files.mkdir()
        self.changes = tables[CHANGE_FEED_TABLE]
        random.Random(0).shuffle(self.changes)

    def deliver(self, changes):
        # Write, then rename atomically so a running stream never reads a partial file.
        write_table(self.source / "arriving", CHANGE_FEED_TABLE, changes)
        (self.source / "arriving").rename(
            self.files / f"{len(list(self.files.iterdir()))}.parquet"
        )

    def run(self, spark, job, pace=ONE_FILE_PER_BATCH):
        return job(spark, self.source, target=self.target, pace=pace)

    def forget_commit(self, batch_id):
        """Delete the batch's commit log entry to simulate a crash just before the commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.target / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def feed(tmp_path):
    return FeedHarness(tmp_path)


@pytest.mark.parametrize("name", streaming.__all__)
def test_handles_out_of_order_duplicate_replayed_and_late_batches(spark, feed, name):
    far_future_change = (
        900,
        "I",
        "2024-07-01",
        "2024-07-01",
        900,
        1,
        1,
        *[None] * 5,
        "2024-07-02",
    )
    feed.deliver([far_future_change, *feed.changes[:90]])
    assert not feed.run(spark, JOBS[name]).isEmpty()
    feed.forget_commit(0)
    feed.deliver(feed.changes[60:170])
    feed.deliver(feed.changes[170:] + feed.changes[:20])
    assert assert_matches_definition(feed.run(spark, JOBS[name]), name, feed.source) > 0


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_change_bursts",
        "stream_expiry_calendar",
        "stream_replaced_subscriptions",
        "stream_subscription_mirror",
    ],
)
def test_single_change_io_does_not_scale_with_table_size(spark, tmp_path, name):
    def make_subscription(n):
        return n, n, n, None, None, None, "Internet", None, "2024-06-01"

    def measure_single_change_io(size):
        feed = FeedHarness(tmp_path / str(size))
        write_table(
            feed.source / "subscriptions.parquet",
            "subscriptions",
            map(make_subscription, range(size)),
        )
        feed.deliver(
            [
                (n, "I", "2024-01-05", "2024-01-05", *make_subscription(n))
                for n in range(size)
            ]
        )
        feed.run(spark, JOBS[name])
        feed.deliver(
            [(size, "D", "2024-01-05 00:10", "2024-01-06", *make_subscription(1500))]
        )
        with rows_read_and_written(spark) as io_metrics:
            feed.run(spark, JOBS[name])
        return io_metrics

    small_io = measure_single_change_io(3000)
    large_io = measure_single_change_io(30_000)
    assert 0 < large_io["written"] == small_io["written"] < 10
    assert 0 < large_io["read"] <= 1.5 * small_io["read"]


def test_hot_device_key_triggers_skew_join(spark):
    changes_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS change_id",
        "IF(id < 30, 'D', 'I') AS change_type",
        "TIMESTAMP_NTZ '2024-01-05 00:00:00' AS changed_ts",
        "1L AS customer_id",
        "IF(id % 3 = 0, 0, id) AS device_id",
        "xxhash64(id) AS subscription_id",
        "'Internet' AS service",
        "0 AS day",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            find_replacements(changes_df, changes_df, timedelta(hours=24))
        )


def test_partially_processed_batch_is_not_treated_as_duplicate(
    spark, feed, monkeypatch
):
    def crash(*args, **kwargs):
        raise OSError("lost the executor")

    job = streaming.stream_replaced_subscriptions
    feed.deliver(feed.changes[:120])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="lost the executor"
    ):
        patched.setattr(KeyedTable, "change", crash)
        feed.run(spark, job)
    feed.deliver(feed.changes[100:])
    assert (
        assert_matches_definition(feed.run(spark, job), job.__name__, feed.source) > 0
    )


def test_late_change_merges_two_bursts(spark, feed):
    def make_change(change_id, time_of_day):
        return (
            change_id,
            "U",
            f"2024-01-05 {time_of_day}",
            "2024-03-01",
            7,
            1,
            *[None] * 7,
        )

    job = streaming.stream_customer_change_bursts
    assert feed.run(spark, job).isEmpty()
    feed.deliver([make_change(1, "10:00"), make_change(2, "11:00")])
    assert feed.run(spark, job).count() == 2
    feed.deliver([make_change(3, "10:30")])
    merged_burst = (
        1,
        parse_ts("2024-01-05 10:00"),
        parse_ts("2024-01-05 11:00"),
        3,
        0,
        None,
    )
    assert collect_tuples(feed.run(spark, job)) == [merged_burst]


def test_stream_restores_session_conf_and_leaves_no_active_queries(spark, feed):
    original_conf = spark.conf.getAll
    feed.run(spark, streaming.stream_hourly_changes)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_stream_with_trigger_interval_processes_new_files_until_stopped(spark, feed):
    job = streaming.stream_subscription_mirror
    options = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, feed.source, feed.target, options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for changes in (feed.changes[:100], feed.changes[100:]):
                processed_rows = sum(
                    progress.numInputRows for progress in query.recentProgress
                )
                feed.deliver(changes)
                while (
                    sum(progress.numInputRows for progress in query.recentProgress)
                    == processed_rows
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_definition(
        future.result(), "stream_subscription_mirror", feed.source
    )


def test_existing_output_without_checkpoint_raises(spark, feed, tmp_path):
    feed.deliver(feed.changes)
    feed.run(spark, streaming.stream_hourly_changes)
    shutil.copytree(feed.target / "hours", tmp_path / "elsewhere" / "hours")
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        streaming.stream_hourly_changes(
            spark, feed.source, target=tmp_path / "elsewhere"
        )


def test_missing_change_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no change feed"):
        streaming.stream_hourly_changes(spark, tmp_path / "mistyped")
