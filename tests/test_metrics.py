import numpy as np
import pandas as pd
import pytest

from keepwatch.operators import metrics
from keepwatch.runtime import create_local_df
from tests.support import roc_auc, collect_sorted_rows


def test_classification_metrics_from_known_confusion_counts(spark):
    counts_df = create_local_df(
        spark,
        [(385, 416, 83, 116), (7, 0, 0, 0)],
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )
    metric_names = metrics.CLASSIFICATION_METRIC_NAMES[:4]
    actual = collect_sorted_rows(
        metrics.round_metrics(
            metrics.with_classification_metrics(counts_df), metric_names
        ),
        *metric_names
    )
    assert actual == [(0.501, 0.218, 0.5829, 0.3174), (1.0, 0.0, 0.0, 0.0)]


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark, as_if_large):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=600)
    predictions = rng.random(600).round(2)
    scored = pd.DataFrame(
        {"model": "mixed", "label": labels, "prediction": predictions}
    )
    scored.loc[::3, "prediction"] = 0.5
    one_class = scored[scored.label == 1].assign(model="one class")
    metrics_df = metrics.classification_metrics(
        spark.createDataFrame(pd.concat([scored, one_class])), ["model"]
    )
    metrics_by_model = {row.model: row for row in metrics_df.collect()}
    assert metrics_by_model["mixed"].roc_auc == pytest.approx(
        roc_auc(scored.label, scored.prediction)
    )
    assert (
        metrics_by_model["mixed"].tp
        == metrics_by_model["one class"].tp
        == (one_class.prediction > 0.5).sum()
    )
    assert metrics_by_model["one class"].roc_auc is None


def test_models_are_ranked_by_metrics_in_order_with_nulls_last(spark):
    metric_rows = [("d", 0.5, None), ("c", 0.5, 0.6), ("b", 0.5, 0.6), ("a", 0.4, 0.9)]
    ranked_df = metrics.rank_models(
        create_local_df(spark, metric_rows, "modelo string, f1 double, auc double"),
        "is_best",
        "f1",
        "auc",
    )
    assert ranked_df["modelo", "is_best"].collect() == [
        ("b", True),
        ("c", False),
        ("d", False),
        ("a", False),
    ]


def test_r_squared_is_null_for_a_constant_target(spark):
    predictions_df = create_local_df(
        spark, [(0.1, 3.1), (0.1, -3.9)], "actual double, guess double"
    )
    metrics_row = metrics.regression_metrics(
        predictions_df, "actual", {"guess": "guess"}, "model"
    ).first()
    assert tuple(metrics_row) == pytest.approx(("guess", 2, 3.5, 12.5**0.5, None))
