"""Baselines that need no trained model: risk rules, single features and group means."""

from pyspark.sql import Column, DataFrame, SparkSession

from keepwatch.functions.risk import churn_rules, has_churned
from keepwatch.functions.validity import churn_flag
from keepwatch.operators import metrics
from keepwatch.schema import NUMERIC_COLUMNS
from keepwatch.sources.inputs import Inputs

_BASELINE_GROUPS = (
    "primary_device",
    "subscription_type",
    "country",
    "binge_watch_sessions",
)


def _high_risk_counts() -> list[Column]:
    return metrics.confusion_counts(has_churned(), churn_rules()["high_risk"])


def rule_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank the four risk rules as churn predictors, in the same way as the trained models."""
    return metrics.evaluate_rules(
        Inputs(spark, data_dir).valid_subscribers(), has_churned(), churn_rules()
    )


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the high-risk rule against actual churn for each country."""
    counts = (
        Inputs(spark, data_dir)
        .valid_subscribers()
        .groupBy("country")
        .agg(*_high_risk_counts())
    )
    return metrics.build_confusion_matrix(counts, "country")


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 of the high-risk rule, with macro and weighted averages."""
    return metrics.classification_report(
        Inputs(spark, data_dir).valid_subscribers().agg(*_high_risk_counts())
    )


def roc_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each numeric column as a churn score, over raw rows with a valid label."""
    labelled = (
        Inputs(spark, data_dir).table("subscribers").withColumn("label", churn_flag())
    )
    return metrics.roc_auc_by_column(
        labelled.where("churned IN ('Yes', 'No')"), NUMERIC_COLUMNS
    )


def regression_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for group-mean predictions of watch time, the baseline a trained model must beat."""
    users = Inputs(spark, data_dir).stored_subscribers(
        "avg_watch_time_minutes", *_BASELINE_GROUPS
    )
    return metrics.group_mean_baselines(
        users, "avg_watch_time_minutes", _BASELINE_GROUPS
    )
