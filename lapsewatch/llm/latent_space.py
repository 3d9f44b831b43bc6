"""Latent semantic analysis of passages (Deerwester et al., 1990) via distributed randomised SVD.

A *passage* is a row of terms (words hashed into a fixed range), padded with term 0. Its TF-IDF
vector holds each term's count times its inverse passage frequency. Every matrix returned by a task
has at most one row per term, so its size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.aggregates import sum_arrays
from lapsewatch.llm.batches import (
    flatten_text_bytes,
    segment_ids,
    segment_positions,
    run_start_mask,
    slice_batches,
)
from lapsewatch.llm.rows import deterministic_uniform, sanitize_text
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.words import HashedWords
from lapsewatch.sinks.scratch import materialized

NUM_TERMS = 1 << 15
# A passage is two adjacent blocks, so any span of up to one block fits within a single passage.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
_PASSAGES_PER_BATCH = 1 << 14
# Small enough for a batch of matrix rows to stay in the CPU cache while it is summed.
_ROWS_PER_BATCH = 1 << 10
_OVERSAMPLING = 8


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes % np.uint64(NUM_TERMS), 1).astype(np.uint16)


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages with 50% overlap, covering a batch of texts."""

    blocks: np.ndarray
    # Per passage: the index of its first block, the index of its text, and its word offset.
    first_block: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, word_counts: np.ndarray) -> Passages:
        """Build passages from the flattened word hashes and the word count of each text."""
        return cls.of_terms(hashes_to_terms(hashes), word_counts)

    @classmethod
    def of_terms(cls, terms: np.ndarray, word_counts: np.ndarray) -> Passages:
        block_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0
        )
        block_offsets = np.cumsum(block_counts) - block_counts
        blocks = np.zeros(block_counts.sum() * BLOCK_WORDS, np.uint16)
        blocks[
            np.repeat(block_offsets * BLOCK_WORDS, word_counts)
            + segment_positions(word_counts)
        ] = terms
        passage_counts = np.maximum(block_counts - 1, 0)
        text_ids = segment_ids(passage_counts)
        positions = segment_positions(passage_counts)
        blocks = blocks.reshape(-1, BLOCK_WORDS)
        return cls(
            blocks,
            block_offsets[text_ids] + positions,
            text_ids,
            positions * BLOCK_WORDS,
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Passages:
        words = HashedWords.of(texts)
        return cls.of(words.hashes, words.counts)

    def parts(self) -> Iterator[Passages]:
        """Yield the passages in bounded batches, so vectors fit in memory for any text length."""
        for offset in range(0, len(self.text), _PASSAGES_PER_BATCH):
            batch_slice = slice(offset, offset + _PASSAGES_PER_BATCH)
            first_blocks = self.first_block[batch_slice]
            blocks = self.blocks[first_blocks[0] : first_blocks[-1] + 2]
            yield Passages(
                blocks,
                first_blocks - first_blocks[0],
                self.text[batch_slice],
                self.start[batch_slice],
            )

    def terms(self) -> np.ndarray:
        return np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )


def tf_idf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    sorted_terms = np.sort(terms.astype(np.int32), axis=1)
    run_starts = np.flatnonzero(run_start_mask(sorted_terms))
    weights = (
        np.diff(run_starts, append=terms.size) * idf[sorted_terms.ravel()[run_starts]]
    )
    return np.sqrt(
        np.bincount(run_starts // terms.shape[1], weights**2, len(terms))
    ).astype(np.float32)


def tf_idf_products(
    passages: np.ndarray, other_passages: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of the TF-IDF vectors of two passage arrays."""
    columns = np.ascontiguousarray(passages.T)
    products = np.zeros(len(passages), np.float32)
    for term in np.ascontiguousarray(other_passages.T):
        term_counts = (columns == term).view(np.uint8).sum(axis=0, dtype=np.uint8)
        products += term_counts * idf.take(term) ** 2
    return products


def sum_term_rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows indexed by each passage's terms (a sparse-dense matrix product)."""
    sums = np.zeros((len(terms), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(terms), 256):
        sums[start : start + 256] = matrix.take(
            terms[start : start + 256].T, axis=0
        ).sum(axis=0)
    return sums


@dataclass(frozen=True)
class CorpusProfile:
    """IDF weights computed over all passages of a corpus, and its term-encoded texts."""

    idf: np.ndarray
    # The ``text`` column stores two bytes per word, so later passes need not tokenise again.
    encoded: DataFrame
    passages: int

    @classmethod
    def of(
        cls, docs: DataFrame, sample_size: int | None = None, seed: int = 0
    ) -> CorpusProfile:
        """Profile a corpus, optionally downsampling its texts to about ``sample_size`` passages."""
        ship_library(docs.sparkSession)
        texts_df = docs.select(sanitize_text().alias("text"))
        encoded_df = materialized(texts_df.mapInArrow(_encode_batches, "text binary"))
        passage_freqs = sum_arrays(
            encoded_df, _count_passages_per_term, (NUM_TERMS,), np.int64
        )
        num_passages = int(passage_freqs[0])
        idf = (np.log((1 + num_passages) / (1 + passage_freqs)) + 1).astype(np.float32)
        idf[0] = 0

        if sample_size is None or num_passages <= sample_size:
            return cls(idf, encoded_df, num_passages)
        sampled_df = encoded_df.filter(
            deterministic_uniform(F.lit(seed), "text") * num_passages < sample_size
        )
        return cls(idf, sampled_df, sample_size)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. ``term_vectors`` holds the top right singular vectors, row-scaled by ``idf``."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fitted(
        cls, corpus: CorpusProfile, query_terms: np.ndarray, rank: int, seed: int
    ) -> LatentSpace:
        """Factorise the matrix A of L2-normalised corpus passages and query passages.

        Both sets get the same total weight, so the space represents the queries well however
        large the corpus is. Uses randomised subspace iteration (Halko, Martinsson and Tropp,
        "Finding structure with randomness", 2011): A stays distributed, each task multiplies its
        rows by the basis, and the partial products are summed.
        """
        spark = corpus.encoded.sparkSession
        idf = corpus.idf
        basis_size = rank + _OVERSAMPLING
        query_df = spark.createDataFrame(
            pa.table({"text": _terms_to_binary(query_terms)})
        ).coalesce(1)
        corpus_weight = min(1.0, len(query_terms) / max(corpus.passages, 1))
        weighted_df = query_df.withColumn("weight", F.lit(1.0)).unionByName(
            corpus.encoded.withColumn("weight", F.lit(corpus_weight))
        )

        def aggregate_products(
            get_basis: Callable, product_fn: Callable, num_rows: int
        ) -> np.ndarray:
            def compute_partial_products(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[np.ndarray]:
                space = cls(idf, get_basis() * idf[:, None])
                for batch in slice_batches(batches):
                    weights = batch["weight"].to_numpy().astype(np.float32)
                    for passages in _decode_passages(batch).parts():
                        scale = (
                            weights[passages.text]
                            / tf_idf_norms(passages.terms(), idf) ** 2
                        )
                        yield product_fn(passages, space.project(passages), scale)

            return sum_arrays(
                weighted_df,
                compute_partial_products,
                (num_rows, basis_size),
                np.float32,
            )

        def make_random_basis() -> np.ndarray:
            return np.random.default_rng(seed).standard_normal(
                (NUM_TERMS, basis_size), np.float32
            )

        basis = aggregate_products(make_random_basis, _project_to_term_space, NUM_TERMS)
        basis *= idf[:, None]
        _orthonormalise(basis)
        broadcast_basis = spark.sparkContext.broadcast(basis)
        _, rotation = np.linalg.eigh(
            aggregate_products(
                lambda: broadcast_basis.value, _partial_gram_matrix, basis_size
            )
        )
        broadcast_basis.destroy()
        basis *= idf[:, None]
        return cls(idf, basis @ rotation[:, -rank:])

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project L2-normalised passages into the latent space."""
        return (
            sum_term_rows(self.term_vectors, terms)
            / tf_idf_norms(terms, self.idf)[:, None]
        )

    def project(self, passages: Passages) -> np.ndarray:
        """Project passages without normalising them. Each block is projected only once."""
        block_vectors = sum_term_rows(self.term_vectors, passages.blocks)
        return (
            block_vectors[passages.first_block]
            + block_vectors[passages.first_block + 1]
        )


def _orthonormalise(matrix: np.ndarray) -> None:
    """Orthonormalise the columns of a tall matrix in place, using its small Gram matrix.

    A QR factorisation would need several double-precision copies. Columns beyond the matrix's
    rank become zero.
    """
    row_chunks = np.array_split(matrix, 32)
    eigvals, eigvecs = np.linalg.eigh(
        sum(chunk.T @ chunk.astype(np.float64) for chunk in row_chunks)
    )
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > 1e-12 * eigvals[-1], eigvals, np.inf)
    )
    for chunk in row_chunks:
        chunk[:] = chunk @ whitening


def _count_passages_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Count the passages containing each term. Index 0 (padding) holds the total passage count."""
    for batch in slice_batches(batches):
        for passages in _decode_passages(batch).parts():
            sorted_terms = np.sort(passages.terms().astype(np.int32), axis=1)
            passage_freqs = np.bincount(
                sorted_terms[run_start_mask(sorted_terms)], minlength=NUM_TERMS
            )
            passage_freqs[0] = len(sorted_terms)
            yield passage_freqs


def _terms_to_binary(terms: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in terms], pa.binary())


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = HashedWords.of(batch["text"])
        terms = np.split(hashes_to_terms(words.hashes), np.cumsum(words.counts)[:-1])
        yield pa.record_batch({"text": _terms_to_binary(terms)})


def _decode_passages(batch: pa.RecordBatch) -> Passages:
    data, offsets = flatten_text_bytes(batch["text"])
    return Passages.of_terms(data.view(np.uint16), np.diff(offsets) // 2)


def _project_to_term_space(
    passages: Passages, projected: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return this batch's contribution to A'AQ, before IDF scaling. Each block is visited once."""
    scaled = projected * scale[:, None]
    block_sums = np.zeros((len(passages.blocks) + 1, scaled.shape[1]), np.float32)
    block_sums[passages.first_block] = scaled
    block_sums[passages.first_block + 1] += scaled
    terms = passages.blocks.ravel()
    block_ids = np.argsort(terms, kind="stable") // BLOCK_WORDS
    return _segment_sum(block_sums, block_ids, np.bincount(terms, minlength=NUM_TERMS))


def _segment_sum(
    matrix: np.ndarray, row_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the ``matrix`` rows indexed by each segment of ``row_ids``, given the segment lengths.

    Segments of similar length are padded to a common width and summed together. The last row of
    ``matrix`` is used for padding and must be all zeros.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    starts = np.cumsum(lengths) - lengths
    widths = 1 << np.frexp(lengths - 1)[1]
    for width in np.unique(widths[lengths > 0]):
        segments = np.flatnonzero((widths == width) & (lengths > 0))
        positions = np.arange(width)[:, None]
        padded_ids = np.where(
            positions < lengths[segments],
            row_ids.take(starts[segments] + positions, mode="clip"),
            -1,
        )
        batch_size = max(_ROWS_PER_BATCH // width, 1)
        for offset in range(0, len(segments), batch_size):
            batch_slice = slice(offset, offset + batch_size)
            id_chunks = np.split(
                padded_ids[:, batch_slice], max(width // _ROWS_PER_BATCH, 1)
            )
            sums[segments[batch_slice]] = sum(
                matrix.take(chunk, axis=0).sum(axis=0) for chunk in id_chunks
            )
    return sums


def _partial_gram_matrix(
    passages: Passages, projected: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return this batch's contribution to Q'A'AQ."""
    return (projected.T * scale) @ projected
