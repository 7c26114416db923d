"""Tests for WindowNetwork gradients (against finite differences) and masked model scoring on held-out texts."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from keepwatch.llm import jobs, masked_model
from keepwatch.llm.masked_model import OOV_ID, MaskedModelTrainer, count_tokens
from keepwatch.llm.window_network import WindowNetwork
from tests.llm import corpus
from tests.llm.corpus import (
    by_id,
    documents,
    empty_documents,
    edge_case_documents,
    prose,
)
from tests.support import LARGE_DATA_SETTINGS

COUNTS = 1000 // np.arange(1, 41)
NETWORK = WindowNetwork.for_counts(COUNTS, radius=2, embedding_size=3, hidden_size=5)
TRAINER = MaskedModelTrainer(
    vocabulary_size=60,
    mask_rate=1.0,
    epochs=2,
    rounds=2,
    batch_windows=64,
    shard_bytes=20000,
)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(size=len(NETWORK.initial_weights(COUNTS)))


def bracketed(seed: int, brackets: int = 20) -> str:
    """Generate random "openN closeN" pairs, so each token is predictable from the other token in its pair."""
    kinds = random.Random(seed).choices(range(20), k=brackets)
    return " ".join(f"open{kind} close{kind}" for kind in kinds)


def test_gradient_matches_finite_differences():
    weights = random_weights()
    windows = np.random.default_rng(1).integers(40, size=(30, 5)).astype(np.uint8)
    deltas = 1e-6 * np.eye(len(weights))
    plus, minus = (
        np.array(
            [
                NETWORK.log_probabilities(weights + sign * delta, windows).sum()
                for delta in deltas
            ]
        )
        for sign in (1, -1)
    )
    np.testing.assert_allclose(
        NETWORK.gradient(weights, windows), (minus - plus) / 2e-6, atol=1e-6
    )


def test_token_probabilities_sum_to_one_and_start_at_unigram_frequencies():
    windows = np.array([[token, 3, 40, 7, 0] for token in range(40)], np.uint8)
    assert np.exp(
        NETWORK.log_probabilities(random_weights(), windows)
    ).sum() == pytest.approx(1)
    untrained = np.exp(
        NETWORK.log_probabilities(NETWORK.initial_weights(COUNTS), windows)
    )
    np.testing.assert_allclose(untrained, COUNTS / COUNTS.sum(), rtol=1e-5)


@pytest.mark.parametrize(("embedding_size", "batch"), [(3, 7), (4, 256)])
def test_training_matches_dense_adagrad_with_sparse_embedding_updates(
    monkeypatch, embedding_size, batch
):
    counts = 10**5 // np.arange(1, 9001)
    rng = np.random.default_rng(2)
    network = WindowNetwork.for_counts(counts, 2, embedding_size, hidden_size=8)
    weights = rng.normal(0, 0.3, len(network.initial_weights(counts)))
    windows = rng.integers([9000, 50, 50, 50, 50], size=(600, 5)).astype(np.uint16)
    batches = np.split(
        windows[np.random.default_rng(600).permutation(600)], range(batch, 600, batch)
    )
    expected = weights.copy()
    squared_grad_sum = np.ones_like(weights)
    for batch_windows in batches:
        gradient = network.gradient(expected, batch_windows)
        squared_grad_sum += gradient**2
        expected -= 0.125 * gradient / np.sqrt(squared_grad_sum)

    update_sizes, sqrt = [], np.sqrt
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda values, **kwargs: update_sizes.append(values.size)
        or sqrt(values, **kwargs),
    )
    np.testing.assert_allclose(
        network.trained(weights, windows, 0.125, batch), expected, atol=1e-9
    )
    assert sum(update_sizes) <= len(batches) * (
        len(weights) - (9001 - 50) * embedding_size
    )


@pytest.mark.parametrize("shift", [-1000, 1000])
def test_scores_and_gradient_are_invariant_to_large_logit_shifts(shift):
    windows = np.random.default_rng(1).integers(40, size=(256, 5)).astype(np.uint8)
    shifted = random_weights()
    for layer in (NETWORK.layers(shifted).classes, *NETWORK.layers(shifted).tokens):
        layer[-1] += shift
    for method in (NETWORK.log_probabilities, NETWORK.gradient):
        np.testing.assert_allclose(
            method(shifted, windows), method(random_weights(), windows), atol=1e-8
        )


def test_count_tokens_counts_all_occurrences(spark):
    texts = [prose(seed, 500) for seed in range(60)]
    expected = Counter(re.findall(r"\w+|\.", " ".join(texts).lower()))
    assert sorted(
        row["count"] for row in count_tokens(documents(spark, texts)).collect()
    ) == sorted(expected.values())


@pytest.fixture(scope="module")
def model(spark):
    return TRAINER.fit(
        documents(
            spark, [*map(bracketed, range(500)), *[f"once{n}" for n in range(60)]]
        )
    )


def test_predicts_held_out_tokens_from_left_and_right_context(spark, model):
    text = bracketed(999, 200)
    shuffled = " ".join(random.Random(0).sample(text.split(), 400))
    perplexity = by_id(
        model.score(documents(spark, [text, shuffled]))
    ).pseudo_perplexity
    # With one-sided context, every other token would be a 1-in-20 guess, giving a perplexity of sqrt(20).
    assert perplexity[0] < 1.5 < np.sqrt(20)
    assert perplexity[1] > 40


def test_pseudo_log_likelihood_sums_over_all_tokens(spark, model):
    texts = [" ".join([bracketed(7)] * repeats) for repeats in (1, 2, 3000)]
    scores = by_id(model.score(documents(spark, texts)))
    score_1x, score_2x, score_3000x = scores.pseudo_log_likelihood
    assert scores.n_tokens.tolist() == [40, 80, 120_000]
    assert score_3000x == pytest.approx(
        score_1x + 2999 * (score_2x - score_1x), rel=1e-3
    )


def test_oov_probability_is_split_in_proportion_to_token_counts(spark, model):
    assert len(model.vocabulary.hashes) == 60
    assert model.vocabulary.counts[0] == 40 + 1
    oov_log_prob = model.network.log_probabilities(
        model.weights, np.array([[OOV_ID, 61, 61, 61, 61]], np.uint8)
    )[0]
    scores = by_id(
        model.score(documents(spark, [f"once{n}" for n in range(60)]))
    ).pseudo_log_likelihood
    assert (
        np.isclose(np.exp(scores - oov_log_prob), 1 / 41, rtol=1e-5, atol=0).sum() == 40
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_rare_tokens_are_scored_by_individual_counts(spark, configure, settings):
    configure(settings)
    counts = {f"rare{n}": 1 + n % 7 for n in range(6000)}
    texts = ["common " * 50, *[f"{word} " * count for word, count in counts.items()]]
    # With a zero learning rate the network predicts unigram frequencies, so the expected scores are known.
    unigram = MaskedModelTrainer(vocabulary_size=1, rounds=1, learning_rate=0).fit(
        documents(spark, texts)
    )

    counts["common"] = 50
    total = sum(counts.values()) + 1
    texts += ["unseen", "", *["rare3 common rare5 rare3 unseen"] * 30]
    expected = [
        sum(np.log(counts.get(word, 1) / total) for word in text.split())
        for text in texts
    ]
    scores = by_id(unigram.score(documents(spark, texts)))
    assert scores.text.tolist() == texts
    np.testing.assert_allclose(scores.pseudo_log_likelihood, expected, rtol=1e-5)


def test_singleton_tokens_are_excluded_from_lookup_join(spark, model, monkeypatch):
    tables, join = {}, masked_model.lookup
    monkeypatch.setattr(
        masked_model,
        "lookup",
        lambda rows, table, key: join(rows, tables.setdefault(key, table), key),
    )
    model.score(documents(spark, ["once1 open1"]))
    assert (model.token_counts.count(), tables["token"].count()) == (100, 40)


def test_training_is_independent_of_input_partitioning(spark):
    docs = documents(spark, map(bracketed, range(200)))
    trainer = replace(TRAINER, epochs=1, rounds=1, mask_rate=0.5)
    np.testing.assert_allclose(
        trainer.fit(docs).weights, trainer.fit(docs.repartition(2)).weights, atol=1e-6
    )


def test_training_is_independent_of_shards_per_task(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_sum_arrays = masked_model.sum_arrays
    docs = documents(spark, map(bracketed, range(200)))
    trainer = replace(TRAINER, epochs=1, rounds=1, shard_bytes=20000 // cores)

    def spy_sum_arrays(df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return original_sum_arrays(df, *args)

    monkeypatch.setattr(masked_model, "sum_arrays", spy_sum_arrays)
    baseline_weights = trainer.fit(docs).weights
    assert task_counts == [cores]
    monkeypatch.setattr(masked_model, "_SHARDS_PER_TASK", 1)
    np.testing.assert_allclose(baseline_weights, trainer.fit(docs).weights, atol=1e-6)
    assert task_counts[1] >= 2 * cores


@pytest.fixture
def places_trained(spark, monkeypatch):
    """Return a function that counts how many of 400 token positions a trainer masks.

    Each document has two tokens, so a token's embedding is updated only when the other token is masked.
    """
    # Add noise because zero-initialised output weights would give the embeddings no gradient in the first batch.
    original_initial_weights = WindowNetwork.initial_weights

    def noisy_initial_weights(network: WindowNetwork, counts: np.ndarray) -> np.ndarray:
        weights = original_initial_weights(network, counts)
        return weights + np.random.default_rng(0).normal(0, 0.1, len(weights)).astype(
            np.float32
        )

    def count_masked_positions(trainer: MaskedModelTrainer) -> int:
        fitted = trainer.fit(
            documents(spark, [f"left{n} right{n}" for n in range(200)])
        )
        weight_delta = fitted.weights - noisy_initial_weights(
            fitted.network, fitted.vocabulary.counts
        )
        return fitted.network.layers(weight_delta).embeddings[1:-1].any(axis=1).sum()

    monkeypatch.setattr(WindowNetwork, "initial_weights", noisy_initial_weights)
    return count_masked_positions


def test_default_trainer_masks_every_position(places_trained):
    assert places_trained(MaskedModelTrainer()) == 400


def test_partial_masking_resamples_positions_each_epoch(places_trained):
    # One sample covers about 200 positions; three independent samples cover about 350.
    assert (
        320
        < places_trained(MaskedModelTrainer(mask_rate=0.5, epochs=3, rounds=1))
        < 380
    )


def test_fits_and_scores_edge_case_documents(spark):
    scores = by_id(
        MaskedModelTrainer(rounds=2)
        .fit(edge_case_documents(spark))
        .score(edge_case_documents(spark))
    )
    tokenless = scores.loc[[corpus.NULL, corpus.EMPTY, corpus.BLANK]]
    assert len(scores) == len(corpus.EDGE_CASE_ROWS)
    assert (
        not tokenless.pseudo_log_likelihood.any()
        and tokenless.pseudo_perplexity.isna().all()
    )
    assert scores.drop(tokenless.index).pseudo_perplexity.between(1, 1e9).all()


def test_model_fitted_on_empty_input_scores_zero(spark):
    empty_model = MaskedModelTrainer(rounds=1).fit(empty_documents(spark))
    assert not by_id(
        empty_model.score(documents(spark, ["kalo mi"]))
    ).pseudo_log_likelihood.any()
    assert empty_model.score(empty_documents(spark)).isEmpty()


def test_pseudo_likelihoods_job_scores_every_document(spark, small_tables):
    scores = by_id(jobs.pseudo_likelihoods(spark, small_tables))
    assert (
        scores.index.tolist()
        == by_id(jobs.read_table(spark, small_tables, "documents")).index.tolist()
    )
    np.testing.assert_allclose(
        scores.pseudo_perplexity,
        np.exp(-scores.pseudo_log_likelihood / scores.n_tokens),
    )
