"""Monthly monitoring of the saved churn model's performance and feature drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.functions.times import utc_month
from keepwatch.functions.validity import churn_flag
from keepwatch.ml.models import Predictor
from keepwatch.operators import metrics, versions
from keepwatch.operators.drift import population_stability
from keepwatch.outputs import RECORD_CLASSIFIER
from keepwatch.plans.training import publish_record_classifier
from keepwatch.runtime import run_concurrently, materialize
from keepwatch.schema import ATTRIBUTE_COLUMNS, NUMERIC_COLUMNS
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store

MONTH = "changed_month"


def _latest_monthly_records(updates: DataFrame) -> DataFrame:
    """Return the latest usable record per user and UTC month of ``changed_at``."""
    usable = versions.usable_updates(updates).select(
        *versions.VERSIONED_COLUMNS, utc_month("changed_at").alias(MONTH)
    )
    return versions.latest_versions(usable, ("user_id", MONTH))


def monthly_model_quality(store: Store, updates: DataFrame) -> DataFrame:
    """Evaluate the saved record classifier per month, with the ROC-AUC of days since last login as a baseline.

    Raises ``ModelNotFoundError`` if the store has no such model.
    """
    scored = Predictor.load(store, RECORD_CLASSIFIER).predict(
        _latest_monthly_records(updates)
    )
    model_scores = materialize(
        scored.select(
            MONTH, churn_flag().alias("label"), "prediction", "days_since_last_login"
        )
    )
    baseline_scores = model_scores.withColumn(
        "prediction", F.col("days_since_last_login")
    )
    tasks = [
        partial(metrics.classification_metrics, df, [MONTH])
        for df in (model_scores, baseline_scores)
    ]
    model_metrics, baseline_metrics = run_concurrently(store.spark, tasks)
    with_counts = model_metrics.selectExpr(
        MONTH,
        "tn + fp + fn + tp AS users",
        "fn + tp AS churn_users",
        f"* EXCEPT ({MONTH})",
    )
    return with_counts.join(
        baseline_metrics.selectExpr(MONTH, "roc_auc AS baseline_auc"), MONTH
    )


def monitor_churn_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model on the snapshot, then evaluate it on each later month to show when to retrain."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    updates = inputs.table("subscriber_updates")
    publish_record_classifier(inputs, store)
    return monthly_model_quality(store, updates)


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift from the snapshot, and how many of its values are previously unseen."""
    inputs = Inputs(spark, data_dir)
    records = _latest_monthly_records(inputs.table("subscriber_updates"))
    text_columns = [name for name in ATTRIBUTE_COLUMNS if name not in NUMERIC_COLUMNS]
    return population_stability(
        inputs.stored_subscribers(*ATTRIBUTE_COLUMNS),
        records,
        MONTH,
        NUMERIC_COLUMNS,
        text_columns,
    )
