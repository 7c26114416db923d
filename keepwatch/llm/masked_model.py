"""Pseudo-log-likelihood scoring with a masked language model trained on the corpus (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context. The vocabulary is built from exact counts
over all documents. Training also uses all documents: shards train in parallel from the same initial weights, and the
resulting weights are averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.arrays import Ragged, lengths_to_offsets
from keepwatch.llm.frames import (
    Columns,
    chunk_slices,
    decode_texts,
    map_batches,
    text_bytes,
    with_text_columns,
)
from keepwatch.llm.sums import sum_arrays
from keepwatch.llm.text import Texts, tokenize
from keepwatch.llm.window_network import WindowNetwork
from keepwatch.operators.joins import lookup
from keepwatch.runtime import materialize, scratch_scope, materialize_with_stats

OOV_ID = 0
# Each task trains up to this many shards sequentially and returns only the sum of their weight updates.
_SHARDS_PER_TASK = 8
_NETWORK_SCORES_SCHEMA = (
    "n_tokens long, network_part double, token array<long>, occurrences array<long>"
)


def _hash_tokens(texts: Texts) -> Ragged:
    return tokenize(texts, symbols=True).hashes


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, with ids starting at 1, and the corpus count for each id.

    Out-of-vocabulary (OOV) tokens share ``OOV_ID``. Its count is their total count, plus one for unseen tokens.
    """

    hashes: pd.Index
    counts: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id and the padding id."""
        return np.min_scalar_type(len(self.counts))

    def ids(self, tokens: Ragged) -> Ragged:
        """Map token hashes to vocabulary ids."""
        return tokens.holding(
            (self.hashes.get_indexer(tokens.values.view(np.int64)) + 1).astype(
                self.id_type
            )
        )

    def windows(self, ids: Ragged, radius: int) -> np.ndarray:
        """Build one context window per token: its id, then the ids of its ``radius`` neighbours on each side."""
        context = [
            ids.shifted(shift, fill=len(self.counts))
            for shift in range(radius, -radius - 1, -1)
            if shift
        ]
        return np.column_stack([ids.values, *context])


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count every word and symbol sequence in the corpus, returning its hash ``token`` and its ``count``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = [
                _hash_tokens(decode_texts(batch["text"][chunk])).values
                for chunk in chunk_slices(batch["text"])
            ]
            yield np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)

    partial_counts = map_batches(
        docs.select(text_bytes().alias("text")),
        count_per_batch,
        "token long, count long",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(token_counts: DataFrame, size: int) -> Vocabulary:
    top_tokens = token_counts.orderBy(F.desc("count"), "token").limit(size)
    hashes, frequencies = (column.to_numpy() for column in top_tokens.toArrow().columns)
    total = token_counts.agg(F.sum("count")).first()[0] or 0
    return Vocabulary(
        pd.Index(hashes), np.append(total - frequencies.sum() + 1, frequencies)
    )


def _pack_token_ids(vocabulary: Vocabulary, texts: Texts) -> Columns:
    """Serialize each text's token ids to bytes, which take far less space than its context windows."""
    return [[row.tobytes() for row in vocabulary.ids(_hash_tokens(texts)).rows()]]


def _sum_over_shards(
    train: Callable[[list[bytes]], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Call ``train`` on the ``ids`` of each ``shard`` and sum the results, holding one shard in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["shard"].to_pylist(), batch["ids"].to_pylist(), strict=True
        )
    )
    return sum(
        train([ids for _, ids in shard]).astype(np.float64)
        for _, shard in groupby(rows, itemgetter(0))
    )


def _compute_network_scores(
    vocabulary: Vocabulary, network: WindowNetwork, weights: np.ndarray, texts: Texts
) -> Columns:
    """Return each text's token count, network log-probability, distinct OOV tokens and their occurrence counts."""
    tokens = _hash_tokens(texts)
    windows = vocabulary.windows(vocabulary.ids(tokens), network.radius)
    log_probs = tokens.holding(network.log_probabilities(weights, windows))
    oov_tokens, occurrences = (
        tokens.holding(tokens.values.view(np.int64))
        .where(windows[:, 0] == OOV_ID)
        .counted()
    )
    return (
        tokens.lengths,
        log_probs.sums(),
        oov_tokens.rows(),
        oov_tokens.holding(occurrences).rows(),
    )


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model: vocabulary, window network, weights and corpus counts from ``count_tokens``.

    The probability of ``OOV_ID`` is split among OOV tokens in proportion to their exact counts, with a count of 1 for
    unseen tokens. ``token_counts`` is materialized and stays valid until the application ends or a ``scratch_scope``
    enclosing the fit exits.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    token_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``, based on the full ``text``.

        The log-likelihood is the sum, in nats, of each token's log-probability given its context. Texts that are null
        or have no tokens get a log-likelihood of 0 and a null perplexity. All rows are preserved, including
        duplicates, and existing columns with these names are replaced.
        """
        # Use a digest of the text as the join key, since ids may be null, duplicated or missing.
        keyed = docs.drop("n_tokens", "pseudo_log_likelihood").withColumn(
            "_digest", F.unhex(F.sha2(text_bytes(), 256))
        )
        scored = lookup(
            keyed, materialize_with_stats(self._text_scores(keyed)), "_digest"
        ).drop("_digest")
        return scored.withColumn(
            "pseudo_perplexity",
            F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens")),
        )

    def _text_scores(self, keyed: DataFrame) -> DataFrame:
        """Compute ``n_tokens`` and ``pseudo_log_likelihood`` for each distinct ``_digest``."""
        score_texts = partial(
            _compute_network_scores, self.vocabulary, self.network, self.weights
        )
        scored = with_text_columns(
            keyed.select("_digest", "text"), score_texts, _NETWORK_SCORES_SCHEMA
        )
        network_scores = materialize(
            scored.drop("text").withColumn("row", F.monotonically_increasing_id())
        )

        # Unmatched tokens default to a count of 1, so the many tokens that occur once can be left out of the join.
        repeated_tokens = materialize_with_stats(self.token_counts.where("count > 1"))
        oov_tokens = lookup(
            network_scores.select(
                "row", F.inline(F.arrays_zip("token", "occurrences"))
            ),
            repeated_tokens,
            "token",
        )
        oov_fraction = F.coalesce("count", F.lit(1)) / int(
            self.vocabulary.counts[OOV_ID]
        )
        oov_scores = oov_tokens.groupBy("row").agg(
            F.sum(F.col("occurrences") * F.log(oov_fraction)).alias("rare_part")
        )
        log_likelihood = F.col("network_part") + F.coalesce("rare_part", F.lit(0.0))
        return (
            network_scores.join(oov_scores.hint("merge"), "row", "left")
            .groupBy("_digest")
            .agg(
                F.min("n_tokens").alias("n_tokens"),
                F.min(log_likelihood).alias("pseudo_log_likelihood"),
            )
        )


@dataclass(frozen=True)
class MaskedModelTrainer:
    """Trains a ``MaskedModel`` with the given hyperparameters.

    Every token position is masked once per epoch; a ``mask_rate`` below 1 resamples that fraction of positions each
    epoch. Documents are hash-partitioned into ``rounds`` subsets. Each subset is split into shards of about
    ``shard_bytes`` of context windows, and the shards' trained weights are averaged before the next round. The learning
    rate decays linearly over all rounds of all ``epochs``.
    """

    vocabulary_size: int = 8191
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    mask_rate: float = 1.0
    epochs: int = 1
    rounds: int = 4
    learning_rate: float = 0.1
    batch_windows: int = 2048
    shard_bytes: int = 4 << 20

    def fit(self, docs: DataFrame) -> MaskedModel:
        """Train on the ``text`` of all documents, partitioned by a hash of ``doc_id`` and ``text``.

        Null and empty texts are ignored. If the corpus has no tokens, the model gives every text a log-likelihood of 0.
        """
        token_counts = materialize_with_stats(count_tokens(docs))
        vocabulary = _build_vocabulary(token_counts, self.vocabulary_size)
        network = WindowNetwork.for_counts(
            vocabulary.counts, self.radius, self.embedding_size, self.hidden_size
        )
        return MaskedModel(
            vocabulary,
            network,
            self._trained_weights(docs, vocabulary, network),
            token_counts,
        )

    @scratch_scope()
    def _trained_weights(
        self, docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork
    ) -> np.ndarray:
        weights = network.initial_weights(vocabulary.counts)
        keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
        examples = materialize(
            with_text_columns(
                keyed, partial(_pack_token_ids, vocabulary), "ids binary"
            ).drop("text")
        )
        window_bytes = (
            self.mask_rate
            * vocabulary.counts.sum()
            * (2 * self.radius + 1)
            * vocabulary.id_type.itemsize
        )
        num_shards = max(math.ceil(window_bytes / (self.rounds * self.shard_bytes)), 1)
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_shards,
            num_cores * math.ceil(num_shards / (num_cores * _SHARDS_PER_TASK)),
        )
        num_steps = self.epochs * self.rounds
        for step in range(num_steps):
            round_examples = (
                examples.where(F.pmod("key", F.lit(self.rounds)) == step % self.rounds)
                .withColumn("shard", F.pmod(F.hash("key"), F.lit(num_shards)))
                .repartitionById(num_tasks, F.col("shard") % num_tasks)
                .sortWithinPartitions("shard", "key")
            )
            learning_rate = self.learning_rate * (1 - step / num_steps)
            train = partial(
                self._train_shard, vocabulary, network, weights, learning_rate, step
            )
            update_sums = sum_arrays(
                round_examples,
                partial(_sum_over_shards, train),
                len(weights) + 1,
                np.float32,
            )
            weights = weights + update_sums[:-1] / max(update_sums[-1], 1)
        return weights

    def _train_shard(
        self,
        vocabulary: Vocabulary,
        network: WindowNetwork,
        weights: np.ndarray,
        learning_rate: float,
        step: int,
        packed_ids: list[bytes],
    ) -> np.ndarray:
        """Train on one shard and return the weight update scaled by the window count, with that count appended."""
        offsets = (
            lengths_to_offsets(np.array([len(ids) for ids in packed_ids]))
            // vocabulary.id_type.itemsize
        )
        windows = vocabulary.windows(
            Ragged(np.frombuffer(b"".join(packed_ids), vocabulary.id_type), offsets),
            self.radius,
        )
        if self.mask_rate < 1:
            windows = windows[
                np.random.default_rng([step, len(windows)]).random(len(windows))
                < self.mask_rate
            ]
        weight_update = (
            network.trained(weights, windows, learning_rate, self.batch_windows)
            - weights
        )
        return len(windows) * np.append(weight_update, np.float32(1))
