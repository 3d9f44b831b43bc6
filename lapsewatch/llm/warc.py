"""Write web pages to deterministic WARC archives and read them back.

1. A first pass computes the digest and size of each payload. These determine which page stores
   each payload, and the page id ranges, which come from exact running sums rather than sampling.
2. The pages are shuffled once into these ranges (*shards*) and sorted.
3. A task streams each shard to files, rolling over when the compressed size would exceed the
   limit. Each file is written to a temporary path and renamed when complete. A retried task writes
   the same bytes under the same names, so losing an executor is safe.
4. The manifest is committed last. Readers open only the files it lists.

Tasks access the folder through pyarrow, which supports HDFS, common object stores and mounted disks.
"""

from __future__ import annotations

import gzip
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.rows import sanitize_text
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.warc_records import (
    Capture,
    digest,
    build_warcinfo_record,
    build_page_record,
    parse_http_payload,
    iter_records,
)
from lapsewatch.operators.scans import SlicedWindowScan, sum_before
from lapsewatch.session import shuffle_partitions
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.scratch import (
    OutputPath,
    materialized,
    resolve_output_folder,
    scratch_scope,
)

# Even a small archive is split into this many shards, provided each still holds at least 1 MB.
_MIN_SHARDS = 64
# Shard size grows to stay within this count, which bounds the broadcast array of shard boundaries.
_MAX_SHARDS = 1 << 20
_BATCH_BYTES = 8 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing a WARC archive."""

    # The WARC-Date of all records.
    date: str = "1970-01-01T00:00:00Z"
    # Maximum compressed file size, unless a single record exceeds it.
    file_bytes: int = 1_000_000_000
    # Approximate bytes of pages per shard; one task writes each shard sequentially.
    shard_bytes: int = 8 << 30
    # Payloads smaller than this are not deduplicated.
    revisit_from_bytes: int = 0


def write_archive(
    pages_df: DataFrame,
    target: OutputPath = None,
    layout: ArchiveConfig = ArchiveConfig(),
) -> str:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the folder path.

    Identical payloads are deduplicated: the row with the largest id becomes the response and the
    others become revisits. Null ids sort lowest, the URL breaks ties, and exact duplicate rows are
    revisits of the first copy. Null html is written as an empty payload and a null URL as
    ``about:blank``. Large pages are never split. Empty input produces an empty manifest, and other
    columns are ignored. Raises ``FileExistsError`` if the folder already holds a committed archive;
    a folder left by an interrupted run can be reused.
    """
    folder = resolve_output_folder(pages_df.sparkSession, target, "warc")
    if _find_committed_manifest(folder):
        raise FileExistsError(f"{folder.path} already holds an archive")
    folder.create()
    ship_library(pages_df.sparkSession)
    payload = sanitize_text("html").cast("binary")
    payloads_df = pages_df.select(
        F.expr(
            "struct(bigint(page_id) AS page_id, make_valid_utf8(url) AS url) AS page"
        ),
        # Distribute pages without an id across shards by content hash.
        F.coalesce("page_id", F.xxhash64("url", "html")).alias("position"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    with scratch_scope():
        sizes_df = materialized(
            payloads_df.withColumn("size", F.length("payload")).drop("payload")
        )
        sharded_df = _partition_by_shard(
            payloads_df,
            _find_revisits(sizes_df, layout),
            _build_shard_column(sizes_df, layout),
        )
        write_partition = partial(_write_shards, folder=folder.uri, layout=layout)
        manifest_df = sharded_df.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest_folder = folder / f"_manifest-{uuid4().hex}"
        manifest_df.repartition(1).sortWithinPartitions("file").write.json(
            (manifest_folder / "files").path
        )
    manifest_folder.mark("_COMMITTED")
    return folder.path


def read_manifest(spark: SparkSession, archive: str | os.PathLike[str]) -> DataFrame:
    """Return ``file``, ``records``, ``bytes`` and ``sha256`` for each file in a committed archive."""
    folder = Folder(spark, archive)
    if not (manifest_name := _find_committed_manifest(folder)):
        raise FileNotFoundError(f"{folder.path} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        (folder / manifest_name / "files").path
    )


def read_archive(spark: SparkSession, archive: str | os.PathLike[str]) -> DataFrame:
    """Read one row per response or revisit. A digest or record count mismatch fails the job.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, the page that a revisit ``refers_to``, ``url``, the ``payload`` of a response,
    and ``file``.
    """
    ship_library(spark)
    manifest_df = read_manifest(spark, archive).repartition(
        shuffle_partitions(spark), "file"
    )
    read_partition = partial(_read_files, folder=Folder(spark, archive).uri)
    return manifest_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_committed_manifest(folder: Folder) -> str | None:
    manifest_names = (
        name
        for name in folder.names(folders_only=True)
        if name.startswith("_manifest-")
    )
    return next(
        (name for name in manifest_names if (folder / name / "_COMMITTED").exists()),
        None,
    )


def _find_revisits(sizes_df: DataFrame, layout: ArchiveConfig) -> DataFrame:
    """Return the ``original`` page for each distinct row with a duplicated payload."""
    eligible_df = sizes_df.where(F.col("size") >= layout.revisit_from_bytes)
    payload_counts_df = eligible_df.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    # Materialize so that the join gets its own shuffle, where a skewed payload key can be split.
    originals_df = materialized(payload_counts_df.where("n > 1").drop("n"))
    return (
        eligible_df.select("page", "position", "content")
        .distinct()
        .join(originals_df, "content")
    )


def _build_shard_column(sizes_df: DataFrame, layout: ArchiveConfig) -> Column:
    """Return a column with the index of the shard whose range contains the row's ``position``."""
    # Add a per-page header overhead so that empty pages also count toward the shard size.
    weights_df = sizes_df.groupBy("position").agg(
        F.sum(F.col("size") + 512).alias("weight")
    )
    total_bytes = weights_df.agg(F.sum("weight")).first()[0] or 0
    target_bytes = min(layout.shard_bytes, max(1 << 20, total_bytes // _MIN_SHARDS))
    bytes_per_shard = max(target_bytes, ceil(total_bytes / _MAX_SHARDS))
    cumulative_df = SlicedWindowScan([]).along(
        weights_df, ["position"], before=sum_before("weight")
    )
    boundaries_df = cumulative_df.groupBy(F.expr(f"before DIV {bytes_per_shard}")).agg(
        F.min("position").alias("first")
    )
    boundaries = np.sort(boundaries_df.toArrow()["first"].to_numpy())
    boundaries_bc = sizes_df.sparkSession.sparkContext.broadcast(boundaries)

    @F.arrow_udf("long")
    def assign_shard(positions: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries_bc.value, positions.to_numpy(), side="right") - 1
        )

    return assign_shard("position")


def _partition_by_shard(
    payloads_df: DataFrame, revisits_df: DataFrame, shard_col: Column
) -> DataFrame:
    """Partition rows by shard and sort them, attaching revisits in the same shuffle."""
    key_cols = ["shard", "position", "page", "content"]
    page_window = Window.partitionBy(*key_cols).orderBy(F.isnotnull("payload"))
    running_window = page_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        payloads_df.unionByName(revisits_df, allowMissingColumns=True)
        .withColumn("shard", shard_col.cast("int"))
        .repartitionById(shuffle_partitions(payloads_df.sparkSession), "shard")
        .select(
            "shard",
            "page",
            "payload",
            F.first("original").over(running_window).alias("original"),
            F.count("payload").over(running_window).alias("copy_no"),
        )
        .where("payload IS NOT NULL")
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), os.path.normpath(folder.removeprefix("file:"))
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    def serialize_row(row: dict) -> bytes:
        capture = Capture(**row["page"], copy_no=row["copy_no"])
        original = Capture(**row["original"]) if row["original"] else capture
        return build_page_record(capture, row["payload"], layout.date, original)

    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = list(
            _write_rolling_files(
                map(serialize_row, shard_rows), folder, f"pages-{shard:07d}", layout
            )
        )
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _write_rolling_files(
    members: Iterator[bytes], folder: str, prefix: str, layout: ArchiveConfig
) -> Iterator[dict]:
    """Write gzip members to size-limited files and yield a manifest entry for each file."""
    fs, root = _resolve_file_system(folder)
    member, file_index = next(members), 0
    while member:
        file_name = f"{prefix}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{uuid4().hex}.tmp"
        warcinfo = build_warcinfo_record(file_name, layout.date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not record_count or size + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        fs.move(temp_path, f"{root}/{file_name}")
        yield {
            "file": file_name,
            "records": record_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }
        file_index += 1


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_pages(folder, entry):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] + 512
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_pages(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = _resolve_file_system(folder)
    record_count = 0
    with fs.open_input_stream(f"{root}/{entry['file']}", compression=None) as stream:
        for headers, block in iter_records(gzip.GzipFile(fileobj=stream)):
            if headers["WARC-Type"] != "warcinfo":
                record_count += 1
                yield _parse_page_row(headers, block) | {"file": entry["file"]}
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records, not {entry['records']}"
        )


def _parse_page_row(headers: dict[str, str], block: bytes) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    is_response = headers["WARC-Type"] == "response"
    payload, payload_bytes = parse_http_payload(block)
    if is_response and digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    return {
        "page_id": get_int_header("WARC-Page-ID"),
        "payload_bytes": payload_bytes,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("WARC-Refers-To-Page-ID"),
        "url": headers["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }
