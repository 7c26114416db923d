"""Toxicity classifier based on the log-likelihood ratio of two Kneser-Ney bigram models, toxic and ordinary.

Each class backs off from its bigrams to its continuation counts, and then to counts shared by both classes.
Class-specific counts are kept only for *discriminative* n-grams, which clearly favour one class. Counts of all other
n-grams move to the shared level, as in Kneser pruning. Both models therefore agree on neutral wording, and noise from
rare words does not mask a few abusive words in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import Ragged, hash_pairs, hash_to_slots
from keepwatch.llm.calibration import Sigmoid
from keepwatch.llm.frames import (
    Columns,
    select_binary_labelled,
    chunk_slices,
    count_by_label,
    decode_texts,
    map_batches,
    sample_texts,
    text_bytes,
    with_text_columns,
)
from keepwatch.llm.text import Texts, words
from keepwatch.operators.joins import lookup
from keepwatch.runtime import materialize, scratch_scope, materialize_with_stats

# An n-gram (the "expression" column) is a word id, or two word ids packed into one integer.
_WORD_BITS = 31
_WORD_MASK = 2**_WORD_BITS - 1
_BUCKET_BITS = 20
_CLASSES = ("ordinary", "toxic")


def word_ids(texts: Texts) -> Ragged:
    """Hash the words of each text to positive integer ids."""
    hashes = words(texts)
    return hashes.holding(np.maximum(hash_to_slots(hashes.values, _WORD_BITS), 1))


def _to_hash_buckets(ids: np.ndarray) -> np.ndarray:
    return ids >> (_WORD_BITS - _BUCKET_BITS)


def _count_ngrams_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one row per text and n-gram, with its count and the word preceding its first occurrence."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            ids = word_ids(decode_texts(batch["text"][chunk]))
            labels = batch["label"][chunk].to_numpy()
            prev_ids = ids.shifted(1)
            has_prev = prev_ids > 0
            ngrams = np.concatenate(
                [ids.values, (prev_ids << _WORD_BITS | ids.values)[has_prev]]
            )
            contexts = np.concatenate([prev_ids, ids.shifted(2)[has_prev]]).astype(
                np.int32
            )
            text_indices = np.concatenate([ids.owners, ids.owners[has_prev]])
            keys = hash_pairs(ngrams.view(np.uint64), text_indices)
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            yield ngrams[first_indices], contexts[first_indices], labels[
                text_indices[first_indices]
            ], counts


def _g_statistic(doc_freqs: list[Column], class_sizes: np.ndarray) -> Column:
    """Compute the G-test statistic for the null hypothesis that an n-gram is equally common in both classes."""
    pooled_rate = (doc_freqs[0] + doc_freqs[1]) / max(int(class_sizes.sum()), 1)
    cells = [
        (freq, pooled_rate * size)
        for freq, size in zip(doc_freqs, class_sizes.tolist(), strict=True)
    ]
    cells += [
        (size - freq, (1 - pooled_rate) * size)
        for freq, size in zip(doc_freqs, class_sizes.tolist(), strict=True)
    ]
    return 2 * sum(
        F.when(obs > 0, obs * F.log(F.try_divide(obs, expected))).otherwise(0.0)
        for obs, expected in cells
    )


def _count_ngrams_by_class(
    sample_df: DataFrame, class_sizes: np.ndarray, significance: float
) -> DataFrame:
    """Count every word and every significant bigram by class.

    The significance test counts an n-gram at most once per text and per distinct preceding word, so near-duplicate
    texts, or repeats within a text, count as one observation. No n-gram has more rows than the sample has texts.
    """
    schema = "expression long, context int, label int, times long"
    occurrences_df = map_batches(
        sample_df.select("label", text_bytes().alias("text")),
        _count_ngrams_per_text,
        schema,
    )
    by_context = occurrences_df.repartition("expression").groupBy(
        "expression", "label", "context"
    )
    count_exprs = [
        F.expr(f"sum(if(label = {label}, times, 0)) AS {name}")
        for label, name in enumerate(_CLASSES)
    ]
    doc_freqs = [F.count_if(F.col("label") == label) for label in (0, 1)]
    is_word = F.col("expression") <= _WORD_MASK
    threshold = F.when(is_word, significance).otherwise(2 * significance)
    return (
        by_context.agg(F.sum("times").alias("times"))
        .groupBy("expression")
        .agg(
            *count_exprs,
            (F.round(_g_statistic(doc_freqs, class_sizes), 9) >= threshold).alias(
                "significant"
            ),
        )
        .where(F.col("significant") | is_word)
    )


@dataclass(frozen=True)
class KneserNeyPair:
    """Interpolated Kneser-Ney models for both classes. Arrays have one column per class, ordinary first.

    The last row of the word and bigram tables is the fallback for out-of-vocabulary entries.
    """

    words: pd.Index
    bigrams: pd.Index
    bigram_mass: np.ndarray
    bigram_backoff: np.ndarray
    word_mass: np.ndarray
    word_backoff: np.ndarray
    shared: np.ndarray

    @property
    def neutral_gap(self) -> float:
        """Toxic minus ordinary log-likelihood of a non-discriminative word, which depends only on backoff weights."""
        ordinary, toxic = np.log(self.word_backoff)
        return toxic - ordinary

    def log_likelihoods(self, ids: Ragged) -> np.ndarray:
        """Compute the log-likelihood of each text under each class."""
        word_indices = self.words.get_indexer(ids.values)
        prev_indices = ids.holding(word_indices).shifted(1, fill=-1)
        shared_probs = self.shared.take(_to_hash_buckets(ids.values))
        pair_ends = np.flatnonzero((word_indices >= 0) & (prev_indices >= 0))
        bigram_indices = self.bigrams.get_indexer(
            ids.values[pair_ends - 1] << _WORD_BITS | ids.values[pair_ends]
        )
        class_log_likelihoods = []
        for label in (0, 1):
            probs = (
                self.word_mass[word_indices, label]
                + self.word_backoff[label] * shared_probs
            )
            probs *= self.bigram_backoff[prev_indices, label]
            probs[pair_ends] += self.bigram_mass[bigram_indices, label]
            class_log_likelihoods.append(ids.holding(np.log(probs)).sums())
        return np.column_stack(class_log_likelihoods)


def _estimate_kneser_ney(
    ngrams: pd.DataFrame, pooled_counts: np.ndarray, totals: np.ndarray, discount: float
) -> KneserNeyPair:
    """Estimate both models from retained n-gram counts, pooled word counts per hash bucket and per-class totals."""
    unigrams = ngrams[ngrams.index <= _WORD_MASK]
    bigrams = ngrams[ngrams.index > _WORD_MASK]
    word_counts, bigram_counts = (
        table[list(_CLASSES)].to_numpy(float) for table in (unigrams, bigrams)
    )
    first_word_indices = unigrams.index.get_indexer(
        bigrams.index.to_numpy() >> _WORD_BITS
    )
    second_word_indices = unigrams.index.get_indexer(
        bigrams.index.to_numpy() & _WORD_MASK
    )

    bigram_mass = np.maximum(bigram_counts - discount, 0) / np.maximum(
        word_counts[first_word_indices], 1
    )
    bigram_backoff = np.ones((len(unigrams) + 1, 2))
    np.subtract.at(bigram_backoff, first_word_indices, bigram_mass)

    # A discriminative n-gram contributes a count of one to the next backoff level; others contribute their full count.
    continuations = word_counts.copy()
    np.subtract.at(continuations, second_word_indices, np.maximum(bigram_counts - 1, 0))
    continuation_totals = totals - (word_counts - continuations).sum(axis=0)
    is_discriminative = unigrams["telling"].to_numpy(bool)[:, None]
    word_mass = (
        is_discriminative
        * np.maximum(continuations - discount, 0)
        / np.maximum(continuation_totals, 1)
    )
    backoff_counts = np.where(is_discriminative, continuations > 0, continuations)
    np.subtract.at(
        pooled_counts,
        _to_hash_buckets(unigrams.index.to_numpy()),
        (word_counts - backoff_counts).sum(axis=1),
    )

    shared_probs = np.maximum(pooled_counts - discount, 0) / max(pooled_counts.sum(), 1)
    shared_probs += (1 - shared_probs.sum()) / len(shared_probs)
    return KneserNeyPair(
        words=unigrams.index,
        bigrams=bigrams.index,
        bigram_mass=np.vstack([bigram_mass, [0, 0]]),
        bigram_backoff=bigram_backoff,
        word_mass=np.vstack([word_mass, [0, 0]]),
        word_backoff=1 - word_mass.sum(axis=0),
        shared=shared_probs.astype(np.float32),
    )


def _fit_models(
    sample_df: DataFrame, significance: float, least_share: float, discount: float
) -> KneserNeyPair:
    counts_df = materialize(
        _count_ngrams_by_class(sample_df, count_by_label(sample_df), significance)
    )
    bucket = F.shiftright("expression", _WORD_BITS - _BUCKET_BITS).alias("slot")
    bucket_counts = (
        counts_df.where(F.col("expression") <= _WORD_MASK)
        .groupBy(bucket)
        .sum(*_CLASSES)
        .toArrow()
    )
    buckets, *class_counts = (column.to_numpy() for column in bucket_counts.columns)
    totals = np.sum(class_counts, axis=1)

    is_frequent = [
        F.col(name) >= max(least_share * total, 1)
        for name, total in zip(_CLASSES, totals.tolist(), strict=True)
    ]
    counts_df = counts_df.withColumn(
        "telling", F.col("significant") & (is_frequent[0] | is_frequent[1])
    )
    explode_expr = f"explode(array(expression, shiftright(expression, {_WORD_BITS}), expression & {_WORD_MASK})) AS expression"
    vocab_df = materialize_with_stats(
        counts_df.where("telling").selectExpr(explode_expr)
    )
    ngrams = (
        lookup(counts_df, vocab_df, "expression", "left_semi")
        .toArrow()
        .to_pandas()
        .set_index("expression")
    )
    pooled_counts = np.bincount(buckets, sum(class_counts), 2**_BUCKET_BITS).astype(
        float
    )
    return _estimate_kneser_ney(ngrams.sort_index(), pooled_counts, totals, discount)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Two language models and a calibration curve that maps their per-word log-likelihood ratio to a probability."""

    models: KneserNeyPair
    neutral_words: int
    curve: Sigmoid

    def predict(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (the probability that the full ``text`` is toxic) and ``predicted`` (1 if >= ``threshold``).

        Also adds ``toxic_log_likelihood`` and ``ordinary_log_likelihood``, in nats per word, and ``margin``: their
        difference minus the neutral baseline, smoothed by ``neutral_words`` so that one unusual word does not flag a
        very short text. Null texts and texts with no words get 0 for the score and these three columns. All rows are
        preserved, including duplicates. Existing columns with these five names are overwritten.
        """
        schema = "score double, margin double, toxic_log_likelihood double, ordinary_log_likelihood double"
        scored_df = with_text_columns(docs, self._predict, schema)
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _predict(self, texts: Texts) -> Columns:
        ids = word_ids(texts)
        lengths = np.maximum(ids.lengths, 1)
        ordinary, toxic = self.models.log_likelihoods(ids).T / lengths
        margins = (
            (toxic - ordinary - self.models.neutral_gap)
            * lengths
            / (lengths + self.neutral_words)
        )
        return self.curve(margins) * (ids.lengths > 0), margins, toxic, ordinary


@scratch_scope()
def fit_toxicity_classifier(
    docs: DataFrame,
    label: str = "toxic",
    texts_per_class: int = 8000,
    significance: float = 10.83,
    least_share: float = 1e-6,
    discount: float = 0.75,
    neutral_words: int = 50,
) -> ToxicityClassifier:
    """Fit a classifier on up to roughly ``texts_per_class`` distinct, untruncated texts per ``label`` (0 and 1).

    Other rows are ignored. A word is discriminative if its G statistic is at least ``significance`` (p = 0.001 by
    default); bigrams need twice that. It must also account for at least ``least_share`` of a class's words, which caps
    the number of discriminative n-grams at ``4 / least_share``. With fewer than two classes, no n-gram is
    discriminative and the two models are identical.
    """
    labelled_df = select_binary_labelled(docs, label)
    sample_df = sample_texts(labelled_df, texts_per_class)
    models = _fit_models(sample_df, significance, least_share, discount)

    model = ToxicityClassifier(models, neutral_words, Sigmoid(50.0, -2.0))
    return replace(
        model,
        curve=model.curve.calibrated(
            model.predict(sample_df), count_by_label(labelled_df)
        ),
    )
