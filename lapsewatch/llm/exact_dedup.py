"""Exact deduplication using an extendible hash index in a shared folder.

Texts are duplicates if they have the same *content*: their UTF-8 bytes without ASCII whitespace.

1. Each map task combines the duplicates in a batch into one *entry*. A text with a billion
   duplicates thus reaches the index once per batch, and its member rows are never shuffled with it.
2. The directory grows until the distinct contents of each bucket fit within the bucket capacity.
3. Each reduce task receives one range of buckets, sorted by key. It resolves hash collisions by
   chaining, comparing contents byte for byte, and writes the files for its buckets.

A duplicate group is identified by its key and its position in the collision chain (``place``), so
texts are never treated as duplicates based on their hash alone.

An entry with a unique key needs no comparison. Unless the index is persisted for later loads, such
entries are indexed without their content, so only candidate duplicates have their content shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.batches import slice_batches
from lapsewatch.llm.hash_directory import KEY_BITS, MAX_DEPTH, HashDirectory
from lapsewatch.llm.rows import (
    IDENTITY_TYPE,
    keep_by_identity,
    select_identity_and_text,
)
from lapsewatch.llm.shipping import ship_library
from lapsewatch.operators.joins import build_bloom_filter, skew_join, union_by_name
from lapsewatch.session import shuffle_partitions
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.scratch import (
    OutputPath,
    materialize_and_clean_up,
    materialized,
    scratch_scope,
    create_scratch_folder,
)

BUCKET_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20
# Bytes that an entry without content adds to a bucket.
_ENTRY_OVERHEAD_BYTES = 32
_WHITESPACE = b" \t\n\x0b\x0c\r"

_MEMBER_TYPE = f"struct<identity: {IDENTITY_TYPE}, n_chars: bigint>"
_ENTRY_SCHEMA = f"key long, text_sha256 string, content binary, size long, members array<{_MEMBER_TYPE}>"
# Only the first entry at each chain position stores its content.
_BUCKET_SCHEMA = "key long, entry long, place int, content binary"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class DedupIndex:
    """An index of the distinct contents of a corpus, stored as one *generation* per load.

    Each generation holds the ``buckets`` added by its load, sorted by key, and a snapshot of the
    ``directory`` after that load. A bucket covers the same key range in all generations, so
    splitting it rewrites no stored data. Concurrent loads are not supported.
    """

    folder: Folder
    key_bits: int
    generations: tuple[Folder, ...] = ()
    directory: HashDirectory | None = None

    @classmethod
    def create(cls, folder: Folder, key_bits: int = KEY_BITS) -> DedupIndex:
        """Create an empty index. Raise ``FileExistsError`` if the folder already contains one."""
        if _list_committed_generations(folder):
            raise FileExistsError(f"{folder.path} already holds an index")
        return cls(folder, key_bits)

    @classmethod
    def open(cls, spark: SparkSession, path: OutputPath) -> DedupIndex:
        """Open the index :func:`find_exact_duplicates` wrote to ``path``, with all committed loads."""
        folder = Folder(spark, path)
        if not (generations := _list_committed_generations(folder)):
            raise FileNotFoundError(f"{folder.path} holds no index")
        directory_table = spark.read.parquet(
            (generations[-1] / "directory").path
        ).toArrow()
        directory = HashDirectory.from_local_depths(
            directory_table.sort_by("bucket")["local_depth"].to_numpy()
        )
        return cls(
            folder, directory_table["key_bits"][0].as_py(), generations, directory
        )

    def rows(self) -> DataFrame:
        paths = ((generation / "buckets").path for generation in self.generations)
        return self.folder.spark.read.schema(f"{_BUCKET_SCHEMA}, size int").parquet(
            *paths
        )

    def known(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``identity`` for the ``docs`` whose content is already indexed."""
        entries = _build_entries(docs, self.key_bits)
        matched = entries.join(
            self._chains_for(entries), ["key", "content"], "left_semi"
        )
        return matched.select(F.inline("members")).select("identity.doc_id", "identity")

    def extended(self, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DedupIndex:
        """Add the new contents of ``docs`` to the index, splitting any buckets that overflow.

        Loads are atomic and idempotent: an interrupted load has no effect, and a rerun adds no content.
        """
        with scratch_scope():
            return self.with_entries(_build_entries(docs, self.key_bits), bucket_bytes)

    def with_entries(self, entries: DataFrame, bucket_bytes: int) -> DedupIndex:
        """Write a generation that assigns a chain position to each of the materialized ``entries``."""
        sizes = entries.select("key", "size")
        chain_rows = entries.select(
            "key", "entry", "content", F.lit(None).cast("int").alias("place")
        )
        if self.generations:
            sizes = sizes.union(
                self.rows().filter("size IS NOT NULL").select("key", "size")
            )
            chain_rows = union_by_name([chain_rows, self._chains_for(entries)])
        directory = _build_directory(sizes, bucket_bytes, self.directory)

        generation = self.folder / f"{len(self.generations):06d}-{uuid4().hex}"
        bucket_rows = _build_bucket_rows(chain_rows, directory)
        bucket_rows.write.parquet((generation / "buckets").path, compression="zstd")
        depths = {
            "bucket": np.arange(directory.buckets),
            "local_depth": directory.local_depths(),
        }
        directory_df = self.folder.spark.createDataFrame(pa.table(depths)).coalesce(1)
        directory_df = directory_df.withColumn("key_bits", F.lit(self.key_bits))
        directory_df.write.parquet((generation / "directory").path)
        generation.mark(_COMMIT_MARKER)
        return replace(
            self, generations=(*self.generations, generation), directory=directory
        )

    def _chains_for(self, entries: DataFrame) -> DataFrame:
        """Return the full chains for the entries' keys. A Bloom filter prunes most others pre-shuffle."""
        is_candidate = F.isnotnull("size") & build_bloom_filter(entries, "key")
        return self.rows().filter(is_candidate).select("key", "place", "content")


def find_exact_duplicates(
    docs: DataFrame,
    index: OutputPath = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group exact duplicates and choose the row to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity`` for
    every row. The text with the most code points is kept, with ties broken by smallest ID (nulls
    last). Null, empty and whitespace-only texts are equal, and long texts are compared in full.
    Identical rows each count toward the group size and get the same result. Empty input produces
    empty output.

    If ``index`` is given, the index is persisted to that new folder. Lowering ``key_bits`` produces
    longer collision chains but does not change the result.
    """

    def compute_decisions() -> DataFrame:
        spark = docs.sparkSession
        folder = create_scratch_folder(spark) if index is None else Folder(spark, index)
        empty_index = DedupIndex.create(folder, key_bits)
        entries = (
            _build_entries_two_pass(docs, key_bits)
            if index is None
            else _build_entries(docs, key_bits)
        )
        chain_positions = (
            empty_index.with_entries(entries, bucket_bytes)
            .rows()
            .select("entry", "place")
        )
        return _build_dedup_decisions(
            entries.drop("content").join(chain_positions, "entry")
        )

    return materialize_and_clean_up(compute_decisions)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one row per :func:`find_exact_duplicates` group, preserving all columns."""
    return keep_by_identity(docs, find_exact_duplicates(docs).filter("kept"))


def _list_committed_generations(folder: Folder) -> tuple[Folder, ...]:
    generations = (folder / name for name in folder.names(folders_only=True))
    return tuple(
        generation
        for generation in generations
        if (generation / _COMMIT_MARKER).exists()
    )


def _build_entries(docs: DataFrame, key_bits: int) -> DataFrame:
    return _materialize_entries(select_identity_and_text(docs), key_bits)


def _build_entries_two_pass(docs: DataFrame, key_bits: int) -> DataFrame:
    """Like :func:`_build_entries`, but only guarantee content for entries that share a key.

    The first pass finds the shared keys, and the second rebuilds their entries with content. The
    Bloom filter on keys treats all rows of a key alike, so a false positive only means that an entry
    carries its content unnecessarily.
    """
    texts = select_identity_and_text(docs)
    hash_entries = _materialize_entries(texts, key_bits, contents=False)
    is_shared = build_bloom_filter(
        materialized(hash_entries.groupBy("key").count().filter("count > 1")), "key"
    )
    candidate_ids = materialized(
        hash_entries.filter(is_shared).select(F.inline("members")).select("identity")
    )
    content_entries = _materialize_entries(
        texts.filter(build_bloom_filter(candidate_ids, "identity")), key_bits
    )
    # Give first-pass entries negative IDs so they cannot collide with second-pass IDs.
    unique_overrides = {
        "entry": -1 - F.col("entry"),
        "size": F.lit(_ENTRY_OVERHEAD_BYTES),
    }
    return union_by_name(
        [
            content_entries.filter(is_shared),
            hash_entries.filter(~is_shared).withColumns(unique_overrides),
        ]
    )


def _materialize_entries(
    texts: DataFrame, key_bits: int, contents: bool = True
) -> DataFrame:
    """Build and materialize entries so that their generated IDs stay stable in later steps."""
    ship_library(texts.sparkSession)
    entries = texts.mapInArrow(
        partial(_deduplicate_batches, key_bits=key_bits, contents=contents),
        _ENTRY_SCHEMA,
    )
    return materialized(entries.withColumn("entry", F.monotonically_increasing_id()))


def _digest_to_key(digest: str, key_bits: int) -> int:
    return int(digest, 16) >> (256 - key_bits) << (KEY_BITS - key_bits)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], key_bits: int, contents: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one entry per distinct content in each batch."""
    for batch in slice_batches(batches, _BATCH_BYTES):
        rows_by_content = defaultdict(list)
        for row_idx, text in enumerate(batch["text"].cast(pa.binary())):
            rows_by_content[text.as_py().translate(None, _WHITESPACE)].append(row_idx)
        digests = [hashlib.sha256(content).hexdigest() for content in rows_by_content]
        n_chars = pc.utf8_length(batch["text"]).cast(pa.int64())
        members = pa.StructArray.from_arrays(
            [batch["identity"], n_chars], ["identity", "n_chars"]
        )
        row_indices = pa.array(rows_by_content.values(), pa.list_(pa.int32()))
        yield pa.record_batch(
            {
                "key": [_digest_to_key(digest, key_bits) for digest in digests],
                "text_sha256": digests,
                "content": pa.array(
                    rows_by_content if contents else [None] * len(rows_by_content),
                    pa.binary(),
                ),
                "size": [len(content) for content in rows_by_content],
                "members": pa.ListArray.from_arrays(
                    row_indices.offsets, members.take(row_indices.values)
                ),
            }
        )


def _build_directory(
    entries: DataFrame, bucket_bytes: int, base_directory: HashDirectory | None
) -> HashDirectory:
    """Build a directory from a histogram of bytes per key prefix, counting duplicates once."""
    sizes = entries.groupBy("key").agg(F.max("size").alias("size"))
    total_bytes = entries.agg(F.sum("size")).first()[0] or 1
    # Aim for several buckets per partition to balance partition sizes.
    capacity = min(
        bucket_bytes, total_bytes / (4 * shuffle_partitions(entries.sparkSession))
    )
    depth = min(MAX_DEPTH, ceil(total_bytes / capacity).bit_length() + 2)
    depth = max(depth, base_directory.depth if base_directory else 0)
    histogram = (
        sizes.groupBy(F.shiftright("key", KEY_BITS - depth)).sum("size").toArrow()
    )
    prefix_bytes = np.zeros(1 << depth, np.int64)
    prefix_bytes[histogram[0].to_numpy()] = histogram[1].to_numpy()
    return HashDirectory.grown(prefix_bytes, capacity, base_directory)


def _build_bucket_rows(chain_rows: DataFrame, directory: HashDirectory) -> DataFrame:
    """Build the bucket rows for new entries. Rows with an existing ``place`` sort first in their chain."""
    spark = chain_rows.sparkSession
    num_buckets = directory.buckets
    broadcast_directory = spark.sparkContext.broadcast(directory)
    num_partitions = min(num_buckets, shuffle_partitions(spark))

    @F.arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        bucket_ids = broadcast_directory.value.bucket_of(keys.to_numpy()).astype(
            np.int64
        )
        return pa.array(bucket_ids * num_partitions // num_buckets, pa.int32())

    return (
        chain_rows.withColumn("owner", get_partition_id("key"))
        .repartitionById(num_partitions, "owner")
        .sortWithinPartitions("key", F.asc_nulls_last("place"))
        .mapInArrow(_assign_chain_positions, _BUCKET_SCHEMA)
        .filter("entry IS NOT NULL")
        .withColumn("size", F.length("content"))
    )


def _assign_chain_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each entry its content's position in the collision chain. Input must be sorted by key."""
    current_key, chain = None, []
    for batch in batches:
        positions, is_new = [], []
        for key, content_scalar in zip(batch["key"].to_pylist(), batch["content"]):
            content = content_scalar.as_py()
            if key != current_key:
                current_key, chain = key, []
            is_new.append(content not in chain)
            if is_new[-1]:
                chain.append(content)
            positions.append(chain.index(content))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "entry": batch["entry"],
                "place": pa.array(positions, pa.int32()),
                "content": pc.if_else(
                    pa.array(is_new, pa.bool_()), batch["content"], None
                ),
            }
        )


def _build_dedup_decisions(entries: DataFrame) -> DataFrame:
    group_keys = ["key", "place"]
    members = entries.select(*group_keys, "text_sha256", F.inline("members"))
    sort_key = F.struct(-F.col("n_chars"), F.isnull("identity.doc_id"), "identity")
    groups = members.groupBy(*group_keys).agg(
        F.min(sort_key)["identity"].alias("keeper"), F.count("*").alias("group_size")
    )
    joined = skew_join(members, groups.filter("group_size > 1"), group_keys, "left")
    kept_identity = F.coalesce("keeper", "identity")
    return joined.select(
        "identity.doc_id",
        kept_identity["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (kept_identity == F.col("identity")).alias("kept"),
        "text_sha256",
        "identity",
    )
