"""Tests for the training run and the outputs served from its saved artifacts."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from keepwatch import outputs
from keepwatch.ml import classifiers
from keepwatch.ml.models import Predictor
from keepwatch.plans import training
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store
from tests.support import (
    get_category_levels,
    roc_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def refreshed(spark, medium_tables, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("refreshed") / "store")
    return (
        store,
        training.refresh_all_outputs(spark, medium_tables, store.root).collect(),
    )


@pytest.fixture
def store(refreshed) -> Store:
    return refreshed[0]


def test_label_does_not_leak_into_features(store):
    manifest = json.loads(
        Path(
            store.path("models", outputs.CHURN_CLASSIFIER, "manifest.json")
        ).read_text()
    )
    assert len(manifest["feature_columns"]) == 28
    assert not {
        "user_id",
        "churned",
        "churned_binary",
        "estimated_monthly_revenue",
    } & set(manifest["feature_columns"])


def test_loaded_model_predictions_match_fitted_model(spark, awkward_tables, tmp_path):
    users_df = Inputs(spark, awkward_tables).stored_clean_users()
    store = Store(spark, tmp_path)
    for fit_fn in (classifiers.fit_forest, classifiers.fit_logistic):
        fitted = classifiers.fit_classifier(
            users_df, classifiers.churn_feature_columns(users_df), fit_fn
        )
        fitted.save(store, "replaced")
        loaded = Predictor.load(store, "replaced")
        assert (loaded.space, get_category_levels(loaded.space)) == (
            fitted.space,
            get_category_levels(fitted.space),
        )
        assert collect_sorted_rows(
            loaded.predict(users_df), "user_id", "prediction"
        ) == collect_sorted_rows(fitted.predict(users_df), "user_id", "prediction")
