"""Detect benchmark contamination in a corpus, including partial quotes and paraphrases.

*Retrieval.* Each item is split into short probes. Every passage of every document is projected into
a latent semantic space and compared with all probes by cosine similarity, using one matrix product
per batch. The few candidate pairs are then rescored on the full TF-IDF vectors.

*Verification.* The task that holds the document aligns the words around each candidate with the
item and classifies the match:

* ``copy``: the longest common subsequence (LCS) covers most of the item;
* ``excerpt``: the LCS covers nearly all of one probe, or the texts share an n-gram of that length;
* ``paraphrase``: the LCS covers a substantial part of the item, and its answer appears nearby.

Document text is never shuffled, and tasks emit only confirmed leaks. A large benchmark is processed
in blocks of bounded size. Each block takes two passes over the corpus terms to fit its latent
space, and one pass to search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import slice_batches
from lapsewatch.llm.latent_space import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    CorpusProfile,
    LatentSpace,
    Passages,
    hashes_to_terms,
    tf_idf_norms,
    tf_idf_products,
)
from lapsewatch.llm.rows import (
    IDENTITY_TYPE,
    row_identity,
    exclude_by_identity,
    select_identity_and_text,
    sanitize_text,
)
from lapsewatch.llm.words import HashedWords
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.scans import SlicedWindowScan, sum_before
from lapsewatch.sinks.scratch import materialize_and_clean_up, materialized

_MATCH_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "match": pa.string(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "word_no": pa.int64(),
    }
)
_LEAK_SCHEMA = (
    f"identity {IDENTITY_TYPE}, "
    "item_id long, match string, overlap double, cosine double, word_no long"
)
# Maximum number of cosine similarities a task holds in memory at once.
_COSINES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a contamination search."""

    rank: int = 128
    # Approximate number of corpus passages used, along with the benchmark, to fit the latent space.
    # None uses all passages.
    sample_passages: int | None = None
    # A passage that quotes a whole probe has a cosine similarity of about 0.7 with it, so this
    # threshold accepts passages that contain a third of the probe.
    min_cosine: float = 0.25
    # Shorter items are skipped because they appear in too many clean documents.
    min_item_words: int = 5
    # Minimum fraction of an item's words that must match for a copy or a paraphrase. Both also
    # require ``min_common_words`` matching words, or all the words of a shorter item.
    copy_share: float = 0.6
    paraphrase_share: float = 0.4
    min_common_words: int = 8
    # Minimum fraction of the answer's IDF weight that a paraphrase must contain, in any word order.
    answer_share: float = 0.8
    excerpt_words: int = 13
    # Longer items are split into overlapping sections of this length, each searched as an item.
    section_words: int = 512
    # A benchmark block holds one item plus the items that start within this many bytes of it.
    block_bytes: int = 4 << 20
    seed: int = 0


class Item(NamedTuple):
    """A benchmark item, or a section of a long item, represented as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


class MatchEvidence(NamedTuple):
    """A match of an item in a text. Stronger matches compare greater."""

    overlap: float
    cosine: float
    match: str
    word_no: int


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel method (2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def _has_common_ngram(left: list[int], right: list[int], length: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[start:] for start in range(length)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))


class BenchmarkIndex:
    """Search index over one benchmark block's probes, embedded in a latent space fitted for them."""

    def __init__(self, items: pa.Table, corpus: CorpusProfile, config: SearchConfig):
        self.search = config
        self.items = list(_iter_search_items(items, config))
        # (item index, start word offset) for each probe.
        self.probes = [
            (item_idx, start)
            for item_idx, item in enumerate(self.items)
            for start in _get_window_starts(len(item.words), BLOCK_WORDS, BLOCK_WORDS)
        ]
        self.terms = np.zeros((len(self.probes), BLOCK_WORDS), np.uint16)
        for row, (item_idx, start) in zip(self.terms, self.probes):
            probe_terms = hashes_to_terms(
                self.items[item_idx].words[start : start + BLOCK_WORDS]
            )
            row[: len(probe_terms)] = probe_terms
        if self.probes:
            self.space = LatentSpace.fitted(
                corpus, self.terms, config.rank, config.seed
            )
            projected = self.space.embed(self.terms)
            projected_norms = np.maximum(np.linalg.norm(projected, axis=1), 1e-6)
            self.directions = np.ascontiguousarray(projected.T / projected_norms)
            # A short probe covers less of a passage, which lowers their cosine similarity.
            length_factors = np.sqrt((self.terms > 0).mean(axis=1, dtype=np.float32))
            self.thresholds = config.min_cosine * length_factors
            # Projection shrinks a probe's norm, and thus all its similarities, by a known factor.
            self.latent_thresholds = self.thresholds * projected_norms
            self.norms = tf_idf_norms(self.terms, corpus.idf)

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, probe, cosine) for pairs similar in both the latent and TF-IDF spaces."""
        terms, idf = passages.terms(), self.space.idf
        norms = tf_idf_norms(terms, idf)
        vectors = self.space.project(passages) / norms[:, None]
        batch_size = max(16, _COSINES_PER_BATCH // len(self.probes))
        for offset in range(0, len(vectors), batch_size):
            is_candidate = (
                vectors[offset : offset + batch_size] @ self.directions
                >= self.latent_thresholds
            )
            passage_idx, probe_idx = np.divmod(
                np.flatnonzero(is_candidate), len(self.probes)
            )
            passage_idx += offset
            products = tf_idf_products(
                terms.take(passage_idx, 0), self.terms.take(probe_idx, 0), idf
            )
            cosines = products / (norms[passage_idx] * self.norms[probe_idx])
            is_similar = cosines >= self.thresholds[probe_idx]
            yield from zip(
                passage_idx[is_similar].tolist(),
                probe_idx[is_similar].tolist(),
                cosines[is_similar].tolist(),
            )

    def verify(
        self, words: np.ndarray, start: int, probe_idx: int
    ) -> tuple[str | None, float]:
        """Return the match type (or None) and overlap of the passage at ``start`` with the probe's item."""
        config, (item_idx, offset) = self.search, self.probes[probe_idx]
        item_words = self.items[item_idx].words.tolist()
        answer = self.items[item_idx].answer
        # Take the span the whole item would occupy, padded for insertions and a trailing answer.
        padding = len(item_words) // 4
        end = start - offset + len(item_words) + BLOCK_WORDS + padding + len(answer)
        window = words[max(0, start - offset - padding) : end]
        window_words = window.tolist()
        item_lcs = lcs_length(item_words, window_words)
        overlap = item_lcs / len(item_words)
        if item_lcs < min(config.min_common_words, len(item_words)):
            return None, overlap
        if overlap >= config.copy_share:
            return "copy", overlap
        passage = words[start : start + PASSAGE_WORDS].tolist()
        probe_lcs = lcs_length(item_words[offset : offset + BLOCK_WORDS], passage)
        if probe_lcs >= config.excerpt_words or _has_common_ngram(
            item_words, window_words, config.excerpt_words
        ):
            return "excerpt", overlap
        if overlap >= config.paraphrase_share:
            weights = self.space.idf[hashes_to_terms(answer)]
            if weights @ np.isin(answer, window) >= config.answer_share * weights.sum():
                return "paraphrase", overlap
        return None, overlap

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int | None], MatchEvidence]:
        """Return the strongest match for each (text index, item ID) pair."""
        hashed = HashedWords.of(texts)
        words = np.split(hashed.hashes, np.cumsum(hashed.counts))
        best_matches: dict = {}
        for passages in Passages.of(hashed.hashes, hashed.counts).parts():
            for passage_idx, probe_idx, cosine in self.candidates(passages):
                text_idx = int(passages.text[passage_idx])
                start = int(passages.start[passage_idx])
                match_type, overlap = self.verify(words[text_idx], start, probe_idx)
                if match_type:
                    key = text_idx, self.items[self.probes[probe_idx][0]].item_id
                    evidence = MatchEvidence(
                        overlap, round(cosine, 3), match_type, start
                    )
                    best_matches[key] = max(best_matches.get(key, evidence), evidence)
        return best_matches


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item it contains.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The output has ``doc_id``,
    ``identity``, ``item_id``, ``match`` (the match type), ``overlap`` (the matched fraction of the
    item or section), ``cosine`` and ``word_no`` (the word offset of the best passage).

    Null and empty documents never match, and null or too-short items are skipped. Long documents
    and items are searched in full. Duplicate items are reported under their smallest ID, and
    duplicate document rows are reported once. The result is empty if either input is empty.
    """

    def compute_leaks() -> DataFrame:
        spark = docs.sparkSession
        texts = select_identity_and_text(docs)
        items = _assign_blocks(benchmark, config.block_bytes)
        corpus = CorpusProfile.of(docs, config.sample_passages, config.seed)
        leak_dfs = [spark.createDataFrame([], _LEAK_SCHEMA).limit(0)]
        for (block,) in items.select("block").distinct().collect():
            block_items = (
                items.filter(F.col("block") == block)
                .toArrow()
                .sort_by([("place", "ascending")])
            )
            if (index := BenchmarkIndex(block_items, corpus, config)).probes:
                broadcast_index = spark.sparkContext.broadcast(index)
                leak_dfs.append(
                    materialized(
                        texts.mapInArrow(
                            partial(_find_leaks_in_batches, index=broadcast_index),
                            _LEAK_SCHEMA,
                        )
                    )
                )
                broadcast_index.destroy()
        return (
            union_by_name(leak_dfs)
            .dropDuplicates(["identity", "item_id"])
            .select("identity.doc_id", "*")
        )

    return materialize_and_clean_up(compute_leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matched items for every row.

    ``item_id``, ``match`` and ``overlap`` describe the row's highest-overlap leak from
    :func:`find_leaks`, with ties broken by smallest item ID. Clean rows get null, null and 0.
    """
    top_leak = F.min(F.struct(-F.col("overlap"), "item_id", "match", "overlap"))
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("identity")
    summary = leaks_by_doc.agg(F.count("*").alias("n_items"), top_leak.alias("worst"))
    return (
        docs.select(row_identity().alias("identity"))
        .join(materialized(summary), "identity", "left")
        .select(
            "identity.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "worst.item_id",
            "worst.match",
            F.zeroifnull("worst.overlap").alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    return exclude_by_identity(docs, find_leaks(docs, benchmark, config))


def _hash_words_per_text(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = HashedWords.of(texts)
    return np.split(words.hashes, np.cumsum(words.counts)[:-1])


def _get_window_starts(num_words: int, length: int, stride: int) -> list[int]:
    """Return start offsets of sliding windows over the words, aligning the last window to the end."""
    return [*range(0, num_words - length, stride), max(num_words - length, 0)]


def _iter_search_items(items: pa.Table, config: SearchConfig) -> Iterator[Item]:
    texts = _hash_words_per_text(items["text"])
    answers = _hash_words_per_text(items["answer"])
    length = config.section_words
    for item_id, words, answer in zip(items["item_id"].to_pylist(), texts, answers):
        if len(words) >= max(config.min_item_words, 1):
            for start in _get_window_starts(len(words), length, length - BLOCK_WORDS):
                section = words[start : start + length]
                # Fall back to the last quarter of the section when the item has no answer.
                last_quarter = section[-ceil(len(section) / 4) :]
                yield Item(item_id, section, answer if len(answer) else last_quarter)


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    distinct_items = benchmark.groupBy(
        sanitize_text().alias("text"), answer.alias("answer")
    ).agg(F.min("item_id").cast("long").alias("item_id"))
    item_bytes = F.octet_length("text") + F.octet_length("answer") + 64
    with_offsets = SlicedWindowScan([]).along(
        distinct_items, ["item_id", "text", "answer"], place=sum_before(item_bytes)
    )
    return materialized(
        with_offsets.withColumn("block", F.expr(f"place DIV {block_bytes}"))
    )


def _find_leaks_in_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        if leaks := index.value.leaks(batch["text"]):
            rows = [
                {"item_id": item_id, **evidence._asdict()}
                for (_, item_id), evidence in leaks.items()
            ]
            identities = batch["identity"].take([text_idx for text_idx, _ in leaks])
            yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA).add_column(
                0, "identity", identities
            )
