"""Text quality classifier based on NBSVM, an SVM with Naive Bayes features (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between high- and low-quality texts, and a linear SVM is
trained on the scaled features. N-grams are extracted from both tokens and token shapes, so all-caps text, symbol spam
and word repetition are detected even for out-of-vocabulary words.

Binary features saturate on long texts, which eventually contain every n-gram. Each text is therefore split into
passages that inherit its label during training, and its margin is the mean of the passage margins.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import Ragged, mix64, hash_to_slots
from keepwatch.llm.calibration import Sigmoid
from keepwatch.llm.frames import (
    Columns,
    select_binary_labelled,
    chunk_slices,
    count_by_label,
    decode_texts,
    sample_texts,
    text_bytes,
    with_text_columns,
)
from keepwatch.llm.sums import sum_arrays
from keepwatch.llm.svm import SparseExamples, Solver
from keepwatch.llm.text import SYMBOL, Texts, tokenize
from keepwatch.runtime import scratch_scope

_MAX_TOKEN_NGRAM_ORDER = 2
_MAX_SHAPE_NGRAM_ORDER = 4
_PASSAGE_TOKENS = 256
_CALIBRATION_MODULUS = 5


def _extract_binary_features(texts: Texts, bits: int) -> tuple[Ragged, np.ndarray]:
    """Return each passage's distinct n-gram hash slots and the index of its source text.

    A word's shape encodes the character classes of its first and last characters, and whether it repeats either of
    the previous two tokens. A run of symbols uses the token itself as its shape.
    """
    tokens, first_kinds, last_kinds = tokenize(texts, symbols=True)
    is_repeat = (tokens.values == tokens.shifted(1)) | (
        tokens.values == tokens.shifted(2)
    )
    word_shapes = mix64(
        (16 * first_kinds + 2 * last_kinds + is_repeat).astype(np.uint64)
    )
    shapes = tokens.holding(
        np.where(first_kinds == SYMBOL, ~tokens.values, word_shapes)
    )
    ngrams = np.column_stack(
        tokens.ngrams(_MAX_TOKEN_NGRAM_ORDER) + shapes.ngrams(_MAX_SHAPE_NGRAM_ORDER)
    )
    offsets, text_indices = tokens.passages(_PASSAGE_TOKENS)
    unique_slots, _ = Ragged(
        hash_to_slots(ngrams.ravel(), bits).astype(np.int32), offsets * ngrams.shape[1]
    ).counted()
    return unique_slots.holding(unique_slots.values.astype(np.int64)), text_indices


def _extract_scaled_features(texts: Texts, ratios: np.ndarray) -> SparseExamples:
    slots, text_indices = _extract_binary_features(texts, len(ratios).bit_length() - 1)
    norms = np.repeat(np.sqrt(slots.lengths, dtype=np.float32), slots.lengths)
    return SparseExamples(slots, ratios.take(slots.values) / norms, text_indices)


def log_count_ratios(
    labelled_df: DataFrame, hash_bits: int, smoothing: float = 1.0
) -> np.ndarray:
    """Compute the smoothed Naive Bayes log-count ratio of label 1 to label 0 for each hash slot."""
    num_slots = 2**hash_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * num_slots, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                slots, text_indices = _extract_binary_features(
                    decode_texts(batch["text"][chunk]), hash_bits
                )
                labels = batch["label"][chunk].to_numpy()[text_indices]
                np.add.at(
                    counts,
                    slots.values + np.repeat(num_slots * labels, slots.lengths),
                    1,
                )
        return counts

    counts = sum_arrays(
        labelled_df.select("label", text_bytes().alias("text")),
        count_features,
        2 * num_slots,
        np.int64,
    )
    neg_counts, pos_counts = counts.reshape(2, num_slots) + smoothing
    return np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted NBSVM model: per-slot log-count ratios and weights, and a margin-to-probability calibration curve."""

    ratios: np.ndarray
    weights: np.ndarray
    curve: Sigmoid

    def predict(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (the probability that the full ``text`` is high quality), ``margin`` and ``predicted``.

        ``predicted`` is 1 if the score is at least ``threshold``, else 0. The margin of a null or empty text is the
        intercept. All rows are preserved, including duplicates. Existing columns with these names are overwritten.
        """
        scored_df = with_text_columns(
            docs, self._predict, "score double, margin double"
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _predict(self, texts: Texts) -> Columns:
        passages = _extract_scaled_features(texts, self.ratios)
        margins = np.bincount(
            passages.sources, passages.margins(self.weights)
        ) / np.bincount(passages.sources)
        return self.curve(margins), margins


@scratch_scope()
def fit_quality_classifier(
    docs: DataFrame,
    label: str = "quality",
    texts_per_class: int = 4000,
    hash_bits: int = 20,
    solver: Solver = Solver(),
) -> QualityClassifier:
    """Fit a classifier on ``text`` and ``label`` (1 for high quality, 0 for low quality), ignoring other rows.

    One fifth of the texts is held out for score calibration. Log-count ratios are computed from all remaining rows,
    while SVM training and calibration use up to roughly ``texts_per_class`` distinct texts per class. If there are no
    labelled rows, every score is 0.5.
    """
    labelled_df = select_binary_labelled(docs, label)
    is_holdout = F.pmod(F.hash("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    ratios = log_count_ratios(labelled_df.where(~is_holdout), hash_bits)
    sample_df = sample_texts(labelled_df, texts_per_class)
    featurize = partial(_extract_scaled_features, ratios=ratios)
    [weights] = solver.fit(
        sample_df.where(~is_holdout), featurize, np.array([[-1, 1]]), len(ratios)
    )

    model = QualityClassifier(ratios, weights, Sigmoid(3.0))
    return replace(
        model,
        curve=model.curve.calibrated(
            model.predict(sample_df.where(is_holdout)), count_by_label(labelled_df)
        ),
    )
