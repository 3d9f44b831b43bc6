"""Language identification using kernel ridge regression with a string kernel.

Each language has a one-vs-rest regression with target 1 for its texts and 0 otherwise. The Nyström
method (Williams and Seeger, 2001) restricts the solutions to weighted sums of kernel similarities
to a few landmark texts. Fitting then only requires summing small matrices computed by each task,
and scoring a batch of texts takes two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.aggregates import sum_arrays
from lapsewatch.llm.batches import apply_text_model, slice_batches
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.string_kernel import LandmarkKernel, ngram_spectrum
from lapsewatch.llm.training import balanced_sample, count_by_label, prepare_examples
from lapsewatch.sinks.scratch import scratch_scope

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 16_000
NUM_LANDMARKS = 256
# Landmarks with more n-grams are evenly downsampled to bound the model size.
_MAX_LANDMARK_NGRAMS = 4096
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a column per language, and a row per landmark plus the intercept."""

    languages: tuple[str, ...] = ()
    kernel: LandmarkKernel | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, scored by its fraction of the summed positive outputs."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_idx):
            outputs = (
                _compute_features(self.kernel, texts.take(valid_idx)) @ self.weights
            )
            clipped_outputs = np.maximum(outputs, 1e-12)
            labels[valid_idx] = np.array(self.languages, object)[outputs.argmax(axis=1)]
            scores[valid_idx] = clipped_outputs.max(axis=1) / clipped_outputs.sum(
                axis=1
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(6))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    examples: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.05,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on examples with ``doc_id``, ``text`` and a language ``label``.

    At most ``max_rows`` rows are used, balanced across languages. Rows with no label or no letters
    are ignored. If no rows remain, an empty model is returned.
    """
    examples = prepare_examples(examples, seed).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    if not (label_counts := count_by_label(examples)):
        return LanguageModel()
    ship_library(examples.sparkSession)
    languages = tuple(label_counts)
    with scratch_scope():
        sample = balanced_sample(examples, label_counts, max_rows)
        spectra = _select_landmark_spectra(sample, max(landmarks, len(languages)))
        kernel = LandmarkKernel(spectra)
        normal_equations = _compute_normal_equations(sample, kernel, languages)

    gram, rhs = np.split(normal_equations, [len(kernel) + 1], axis=1)
    penalty = np.pad(kernel.against(spectra), (0, 1))
    # Use least squares because duplicate landmarks make the system singular.
    weights = np.linalg.lstsq(gram + ridge * penalty, rhs, rcond=1e-12)[0]
    return LanguageModel(languages, kernel, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, using only its text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is
    empty. Long texts are scored in full, and ties go to the language that sorts first. Duplicate
    rows and rows with a null ID each produce an output row. Empty input produces empty output.
    """
    return_type = "struct<lang_pred: string, score: double>"
    prediction = apply_text_model(
        docs.sparkSession, model, LanguageModel.predict, return_type
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _compute_features(kernel: LandmarkKernel, texts: pa.Array) -> np.ndarray:
    """Return each text's kernel similarities to the landmarks, plus an intercept column."""
    similarities = kernel.against([ngram_spectrum(text) for text in texts.to_pylist()])
    return np.column_stack([similarities, np.ones(len(texts))])


def _select_landmark_spectra(sample: DataFrame, num_landmarks: int) -> list[np.ndarray]:
    """Return the n-gram spectra of ``num_landmarks`` texts, selected round-robin across languages."""

    @F.arrow_udf("binary")
    def compute_downsampled_spectra(texts: pa.Array) -> pa.Array:
        spectra = (ngram_spectrum(text) for text in texts.to_pylist())
        downsampled = (
            ngrams[:: ceil(len(ngrams) / _MAX_LANDMARK_NGRAMS)] for ngrams in spectra
        )
        return pa.array([ngrams.tobytes() for ngrams in downsampled], pa.binary())

    rank_in_label = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    sort_keys = ["turn", "label", "lot"]
    landmark_keys = (
        sample.select("label", "lot", rank_in_label.alias("turn"))
        .orderBy(*sort_keys)
        .limit(num_landmarks)
    )
    landmark_texts = sample.join(F.broadcast(landmark_keys), ["label", "lot"])
    rows = sorted(
        landmark_texts.select(
            *sort_keys, compute_downsampled_spectra("text").alias("grams")
        ).collect()
    )
    return [np.frombuffer(row.grams, np.uint32) for row in rows]


def _compute_normal_equations(
    sample: DataFrame, kernel: LandmarkKernel, languages: tuple[str, ...]
) -> np.ndarray:
    """Return the block matrix [X'X | X'Y] for features X and one-vs-rest targets Y."""
    broadcast_kernel = sample.sparkSession.sparkContext.broadcast(kernel)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            features = _compute_features(broadcast_kernel.value, batch["text"])
            label_idx = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            yield features.T @ np.column_stack(
                [features, np.eye(len(languages))[label_idx]]
            )

    num_features = len(kernel) + 1
    return sum_arrays(
        sample, compute_partial_sums, (num_features, num_features + len(languages))
    )
