"""Test the language, quality and toxicity classifiers against reference implementations and on held-out texts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepwatch.llm import jobs
from keepwatch.llm.arrays import Ragged
from keepwatch.llm.frames import sample_texts
from keepwatch.llm.language import fit_language_identifier
from keepwatch.llm.quality import fit_quality_classifier, log_count_ratios
from keepwatch.llm.svm import SparseExamples, Solver
from keepwatch.llm.text import words
from keepwatch.llm.toxicity import fit_toxicity_classifier
from keepwatch.runtime import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    by_id,
    documents,
    held_out_with_labels,
    generate_words,
    empty_documents,
    edge_case_documents,
    prose,
)
from tests.support import roc_auc

# Synthetic languages with real codes. Related languages share all but two syllables; "xx" has no known family.
LANGUAGES = {
    "da": generate_words("sk en et or ig de øj æg", seed=1),
    "sv": generate_words("sk en et or ig de öj äg", seed=2),
    "es": generate_words("la os ar mi co ta ñe ll", seed=3),
    "pt": generate_words("la os ar mi co ta ão nh", seed=4),
    "it": generate_words("la os ar mi co ta zz gl", seed=5),
    "xx": generate_words("жу ки ло на бе вы", seed=6),
}
# Harmless synthetic placeholders for abusive language. The phrase consists of two ordinary words.
INSULTS = ("grok", "snarf", "blarg")
PHRASE = f"{corpus.WORDS[30]} {corpus.WORDS[31]}"


def make_labelled_df(spark, rows: list[tuple], label_ddl: str):
    return corpus.with_conflicting_columns(
        create_local_df(spark, rows, f"text string, {label_ddl}")
    ).coalesce(2)


def leading_columns_schema(result) -> str:
    return ",".join(map(":".join, result.dtypes[:4]))


def assert_held_out_fold(result, num_folds: int, fold: int) -> None:
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in result.index
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_dual_coordinate_descent_converges_with_single_or_multiple_shards(
    spark, shard_bytes
):
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], 120)
    points = (rng.normal(size=(120, 3)) + labels[:, None] * [1.0, 0.5, 0] + 0.3).round(
        3
    )

    def parse_features(texts):
        values = np.array([text.split() for text in texts], np.float32)
        feature_indices = Ragged(
            np.tile(np.arange(3), len(texts)), 3 * np.arange(len(texts) + 1)
        )
        return SparseExamples(feature_indices, values.ravel(), np.arange(len(texts)))

    rows = [
        (" ".join(map(str, point)), int(label > 0))
        for point, label in zip(points, labels, strict=True)
    ]
    sample = sample_texts(create_local_df(spark, rows, "text string, label int"), 1000)
    solver = Solver(
        cost=0.05, rounds=40, local_epochs=10, tolerance=0.002, shard_bytes=shard_bytes
    )
    [weights] = solver.fit(sample, parse_features, np.array([[-1, 1]]), 3)

    signed_features, duals = labels[:, None] * np.column_stack(
        [points, np.ones(120)]
    ), np.zeros(120)
    for _ in range(20_000):
        duals = np.clip(
            duals + (1 - signed_features @ (signed_features.T @ duals)) / 500, 0, 0.05
        )
    actual_loss, optimal_loss = (
        w @ w / 2 + 0.05 * np.maximum(0, 1 - signed_features @ w).sum()
        for w in (weights, signed_features.T @ duals)
    )
    assert actual_loss == pytest.approx(optimal_loss, rel=0.003)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(seed, 80, vocabulary), lang)
        for lang, vocabulary in LANGUAGES.items()
        for seed in range(25)
    ]
    return fit_language_identifier(
        make_labelled_df(
            spark, [*rows, (None, "da"), ("123", "zz"), ("hej", None)], "lang string"
        )
    )


def test_identifier_fits_family_model_and_one_vs_one_models_per_family(identifier):
    assert list(identifier.families.names) == ["germanic", "romance", "xx"]
    svm_counts = {
        family: len(classifier.weights)
        for family, classifier in identifier.languages.items()
    }
    assert svm_counts == {"germanic": 1, "romance": 3, "xx": 0}


def test_distinguishes_related_languages_in_short_unseen_texts(spark, identifier):
    expected = [lang for lang in LANGUAGES for _ in range(30)]
    texts = [
        prose(100 + seed, 10, LANGUAGES[lang]) for seed, lang in enumerate(expected)
    ]
    predictions = by_id(identifier.predict(documents(spark, texts)))
    assert (predictions.lang_pred == expected).mean() > 0.98
    assert predictions.score.between(0, 1).all()
    assert set(predictions[predictions.lang_pred == "pt"].family) == {"romance"}


def test_identifier_uses_full_text_and_has_low_confidence_on_unknown_script(
    spark, identifier
):
    mostly_swedish = (
        f"{prose(1, 2000, LANGUAGES['es'])} {prose(2, 30_000, LANGUAGES['sv'])}"
    )
    predictions = by_id(
        identifier.predict(documents(spark, [mostly_swedish, "γεια σου κοσμε " * 40]))
    )
    assert predictions.lang_pred[0] == "sv"
    assert predictions.score[1] < 0.4 < predictions.score[0]


def test_language_is_undetermined_for_texts_without_letters(spark, identifier):
    predictions = by_id(identifier.predict(edge_case_documents(spark)))
    assert len(predictions) == len(corpus.EDGE_CASE_ROWS)
    undetermined = predictions[predictions.lang_pred == "und"]
    assert undetermined.index.tolist() == [
        corpus.NULL,
        corpus.EMPTY,
        corpus.BLANK,
        corpus.SYMBOLS,
    ]
    assert (undetermined.score == 0).all() and undetermined.family.isna().all()
    assert identifier.predict(empty_documents(spark)).isEmpty()


def test_identifier_handles_zero_or_one_training_language(spark):
    documents_df = documents(spark, ["kalo mi"])
    assert (
        by_id(
            fit_language_identifier(empty_documents(spark)).predict(documents_df)
        ).lang_pred[0]
        == "und"
    )
    assert (
        by_id(
            fit_language_identifier(edge_case_documents(spark)).predict(documents_df)
        ).lang_pred[0]
        == "en"
    )


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    result = jobs.document_languages(spark, medium_tables)
    assert (
        leading_columns_schema(result)
        == "doc_id:bigint,held_out:boolean,lang_pred:string,score:double"
    )
    assert_held_out_fold(by_id(result), 3, 1)
    held_out = held_out_with_labels(result, medium_tables, "documents")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99


def junk(seed: int, words=corpus.WORDS) -> str:
    """Generate synthetic low-quality text using all caps, symbol spam or repeated words."""
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} ###",
        lambda word: f"{word} " * 6,
    ][seed % 3]
    return " ".join(map(corrupt_word, prose(seed, 40, words).split()))


@pytest.fixture(scope="module")
def quality_classifier(spark):
    rows = [(prose(seed), 1) for seed in range(150)] + [
        (junk(seed), 0) for seed in range(150, 210)
    ]
    rows += [(None, 0), ("x", None), ("y", 7)]
    return fit_quality_classifier(
        make_labelled_df(spark, rows, "quality int"), hash_bits=16
    )


def test_log_count_ratios_count_each_text_once_per_ngram(spark):
    rows = [("good good good both", 1), ("good both", 1), ("bad both", 0)]
    ratios = log_count_ratios(
        create_local_df(spark, rows, "text string, label int"), 18
    )
    good, both, bad, unseen = ratios[
        words(["good both bad unseen"]).values >> np.uint64(64 - 18)
    ]
    np.testing.assert_allclose(
        np.array([good, both, bad]) - unseen, np.log([3, 3 / 2, 1 / 2]), rtol=1e-5
    )


def test_detects_low_quality_text_with_unseen_vocabulary(spark, quality_classifier):
    texts = [
        make_text(seed, words=LANGUAGES["es"])
        for make_text in (prose, junk)
        for seed in range(500, 530)
    ]
    assert (
        by_id(quality_classifier.predict(documents(spark, texts))).predicted.tolist()
        == [1] * 30 + [0] * 30
    )


def test_quality_classifier_scores_all_edge_case_rows(spark, quality_classifier):
    predictions = by_id(quality_classifier.predict(edge_case_documents(spark)))
    assert (
        len(predictions) == len(corpus.EDGE_CASE_ROWS)
        and predictions.score.between(0, 1).all()
    )
    assert (
        predictions.margin[corpus.NULL]
        == predictions.margin[corpus.EMPTY]
        == quality_classifier.weights[-1]
    )
    assert predictions.predicted[corpus.LONG] == 1
    assert quality_classifier.predict(empty_documents(spark)).isEmpty()


def test_quality_score_is_one_half_without_training_data(spark):
    model = fit_quality_classifier(
        empty_documents(spark).withColumn("quality", F.lit(1)), hash_bits=10
    )
    assert (by_id(model.predict(edge_case_documents(spark))).score == 0.5).all()


def test_quality_accuracy_on_held_out_documents(spark, medium_tables):
    result = jobs.quality_scores(spark, medium_tables)
    assert (
        leading_columns_schema(result)
        == "doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    assert_held_out_fold(by_id(result), 5, 0)
    held_out = held_out_with_labels(result, medium_tables, "labels")
    assert (held_out.predicted == (held_out.score >= 0.3)).all()
    assert (held_out.predicted == held_out.quality).mean() > 0.98


def kneser_ney_log_likelihood(
    text: str, class_texts: list[str], other_texts: list[str], discount: float = 0.75
) -> float:
    """Return the mean log-likelihood per word under a reference interpolated Kneser-Ney model.

    The base distribution counts the classes in which each word occurs.
    """
    unigrams = Counter(word for line in class_texts for word in line.split())
    bigrams = Counter(pair for line in class_texts for pair in pairwise(line.split()))
    continuations = Counter(word for _, word in bigrams) + Counter(
        line.split()[0] for line in class_texts
    )
    class_counts = Counter(set(unigrams)) + Counter(
        {word for line in other_texts for word in line.split()}
    )

    def interpolate(
        counts: Counter, total: int, word: str, lower_order_prob: float
    ) -> float:
        discounted_total = sum(count - discount for count in counts.values())
        return (
            (
                max(counts[word] - discount, 0)
                + (total - discounted_total) * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def bigram_probability(prev_word: str | None, word: str) -> float:
        base_prob = interpolate(class_counts, class_counts.total(), word, 2**-20)
        unigram_prob = interpolate(
            continuations, continuations.total(), word, base_prob
        )
        next_word_counts = Counter(
            {
                second: count
                for (first, second), count in bigrams.items()
                if first == prev_word
            }
        )
        return interpolate(next_word_counts, unigrams[prev_word], word, unigram_prob)

    return sum(
        math.log(bigram_probability(*pair)) for pair in pairwise([None, *text.split()])
    ) / len(text.split())


def test_toxicity_models_match_reference_kneser_ney_at_zero_significance(spark):
    toxic = ["you grok you grok", "a grok is a snarf", "snarf"]
    ordinary = ["you are a friend", "a friend is a gift"]
    rows = [(text, 1) for text in toxic] + [(text, 0) for text in ordinary]
    model = fit_toxicity_classifier(
        make_labelled_df(spark, rows, "toxic int"), significance=0
    )
    texts = ["you grok", "a friend is a snarf", "unheard of gift", "grok"]
    predictions = by_id(model.predict(documents(spark, texts)))
    for class_name, class_texts, other_texts in [
        ("toxic", toxic, ordinary),
        ("ordinary", ordinary, toxic),
    ]:
        expected = [
            kneser_ney_log_likelihood(text, class_texts, other_texts) for text in texts
        ]
        np.testing.assert_allclose(
            predictions[f"{class_name}_log_likelihood"], expected, rtol=1e-5
        )


def make_abusive_text(seed: int, expressions, length: int = 120) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, length).split()
    for index in rng.sample(range(length), length // 30):
        tokens[index] = rng.choice(expressions)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def toxicity_classifier(spark):
    rows = [(prose(seed, 120), 0) for seed in range(300)]
    rows += [
        (make_abusive_text(seed, INSULTS if seed % 2 else [PHRASE]), 1)
        for seed in range(300, 380)
    ]
    rows += [
        (corpus.replace_random_words(make_abusive_text(400, INSULTS), 1, seed), 1)
        for seed in range(25)
    ]
    return fit_toxicity_classifier(
        make_labelled_df(
            spark, [*rows, (None, 1), ("", 0), ("grok", None)], "toxic int"
        )
    )


def test_flags_texts_with_a_few_insults_or_toxic_bigrams(spark, toxicity_classifier):
    seeds = range(500, 530)
    texts = [
        make_abusive_text(seed, expressions)
        for expressions in (INSULTS, [PHRASE])
        for seed in seeds
    ] + [prose(n, 120) for n in seeds]
    assert (
        by_id(toxicity_classifier.predict(documents(spark, texts))).predicted.tolist()
        == [1] * 60 + [0] * 30
    )


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, toxicity_classifier):
    assert (
        by_id(
            toxicity_classifier.predict(documents(spark, [prose(400, 120)]))
        ).predicted[0]
        == 0
    )


def test_toxicity_score_is_not_biased_against_short_texts(spark, toxicity_classifier):
    texts = [
        " ".join(f"unheard{index}" for index in range(length))
        for length in (1, 3, 30, 3000)
    ]
    predictions = by_id(toxicity_classifier.predict(documents(spark, texts)))
    np.testing.assert_allclose(predictions.margin, 0, atol=1e-6)
    assert predictions.score.max() < 0.1


def test_edge_case_rows_are_not_toxic(spark, toxicity_classifier):
    predictions = by_id(toxicity_classifier.predict(edge_case_documents(spark)))
    assert (
        len(predictions) == len(corpus.EDGE_CASE_ROWS)
        and not predictions.predicted.any()
    )
    assert predictions.score[[corpus.NULL, corpus.EMPTY, corpus.SYMBOLS]].tolist() == [
        0,
        0,
        0,
    ]
    assert toxicity_classifier.predict(empty_documents(spark)).isEmpty()


@pytest.mark.parametrize("rows", [[], [("kalo mi", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, rows):
    predictions = by_id(
        fit_toxicity_classifier(make_labelled_df(spark, rows, "toxic int")).predict(
            edge_case_documents(spark)
        )
    )
    assert not predictions.predicted.any() and not predictions.margin.any()


def test_toxicity_accuracy_on_held_out_documents(spark, medium_tables):
    data_dir = medium_tables.replace("sf0.01", "sf0.1")
    result = jobs.toxicity_scores(spark, data_dir)
    assert (
        leading_columns_schema(result)
        == "doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    assert_held_out_fold(by_id(result), 4, 2)
    held_out = held_out_with_labels(result, data_dir, "labels")
    assert roc_auc(held_out.toxic == 1, held_out.score) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.97
