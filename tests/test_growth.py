"""Test that trees trained from histograms of binned features match those trained by Spark ML."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from keepwatch.ml import bins, classifiers
from keepwatch.ml.models import predicted
from keepwatch.runtime import MAX_UNAGGREGATED_ROWS, create_local_df
from tests.support import to_pandas_by_user

NUM_USERS = 3001


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(7)

    def make_user(user_id: int) -> tuple:
        idle = rng.random()
        plan = rng.randrange(4)
        country_id = rng.randrange(6)
        churned = rng.random() < 0.1 + 0.5 * idle * (country_id % 2) + 0.1 * plan
        return (
            user_id,
            idle,
            plan,
            f"land {country_id}",
            rng.choice(["F", "M", "X", None]),
            int(churned),
        )

    schema = "user_id bigint, idle double, plan int, country string, gender string, churned_binary int"
    users_df = create_local_df(spark, map(make_user, range(NUM_USERS)), schema)
    fold = F.expr("int(user_id % 4 - 1)")
    with classifiers.churn_examples(users_df, users_df.columns[1:-1], fold) as encoded:
        yield encoded


def collect_predictions(model, df) -> list[float]:
    return to_pandas_by_user(
        predicted(model, df).select("user_id", "prediction")
    ).prediction.tolist()


def spy_on_fit_row_counts(estimator_cls: type, monkeypatch) -> list[int]:
    """Patch ``estimator_cls.fit`` and return a list that records the input row count of each call."""
    row_counts, original_fit = [], estimator_cls.fit
    monkeypatch.setattr(
        estimator_cls,
        "fit",
        lambda estimator, df: row_counts.append(df.count())
        or original_fit(estimator, df),
    )
    return row_counts


def test_each_tree_gets_an_independent_poisson_bootstrap():
    sample_counts = bins._bootstrap_counts(
        np.random.default_rng(1).integers(-(2**63), 2**63, 100_000), 80
    )
    np.testing.assert_allclose(sample_counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose((sample_counts == 0).mean(axis=1), 1 / np.e, atol=0.01)
    np.testing.assert_allclose(np.cov(sample_counts), np.eye(80), atol=0.03)


def test_forest_on_large_input_uses_histograms_and_feature_subsampling(
    examples, configure, monkeypatch
):
    expected = collect_predictions(classifiers.fit_forest(examples), examples.held_out)
    configure({MAX_UNAGGREGATED_ROWS: "1000"})
    row_counts = spy_on_fit_row_counts(RandomForestClassifier, monkeypatch)
    forest = classifiers.fit_forest(examples)
    actual = collect_predictions(forest, examples.held_out)

    assert max(row_counts) <= 2
    assert len(forest.trees) == 25 and max(tree.depth for tree in forest.trees) == 8
    assert (
        len({tree.toDebugString.partition("feature ")[2][:2] for tree in forest.trees})
        >= 4
    )
    assert np.corrcoef(actual, expected)[0, 1] > 0.95 and np.mean(
        actual
    ) == pytest.approx(np.mean(expected), abs=0.02)
