"""Near-duplicate detection with SimHash.

Documents with the same fingerprint are collapsed before joining and clustering, so a large group
of duplicates costs no more than a single document. See Charikar, "Similarity estimation techniques
from rounding", 2002.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.popcount_join import (
    FINGERPRINT_BITS,
    MAX_CELL_POINTS,
    find_close_pairs,
)
from lapsewatch.llm.rows import keep_by_identity, select_identity_and_text
from lapsewatch.llm.shipping import ship_library
from lapsewatch.operators.graph import connected_components_from_edges
from lapsewatch.operators.joins import skew_join
from lapsewatch.sinks.scratch import materialize_and_clean_up, materialized

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the shingles' XXH64 hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` and ``identity`` per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest id (nulls last), and that document is marked
    ``kept``. Null, empty and blank texts have fingerprint 0 and are linked like any other. Long
    texts are not truncated. Duplicate rows get the same result, and empty input gives no rows.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary())
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    def build_clusters() -> DataFrame:
        fingerprints = materialized(
            select_identity_and_text(docs).select(
                "identity", simhash_udf("text").alias("fingerprint")
            )
        )
        sort_key = F.struct(F.isnull("identity.doc_id").alias("nameless"), "identity")
        distinct_fingerprints = materialized(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        canonical_docs = _select_canonical_docs(
            distinct_fingerprints,
            find_close_pairs(distinct_fingerprints, max_distance, max_cell_points),
        )
        return skew_join(fingerprints, canonical_docs, "fingerprint").select(
            "identity.doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
                "fingerprint"
            ),
            F.col("keeper.doc_id").alias("component_id"),
            (F.col("keeper") == F.col("identity")).alias("kept"),
            "identity",
        )

    ship_library(docs.sparkSession)
    return materialize_and_clean_up(build_clusters)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep the canonical row, with all columns, of each :func:`find_near_duplicates` component."""
    return keep_by_identity(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def _select_canonical_docs(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each distinct fingerprint to ``keeper``, the first document in its component."""
    components = connected_components_from_edges(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered = skew_join(fingerprints, components, "fingerprint", "left")
    clustered = clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_docs = clustered.groupBy("component").agg(
        F.min("first")["identity"].alias("keeper")
    )
    return skew_join(clustered, canonical_docs, "component").select(
        "fingerprint", "keeper"
    )
