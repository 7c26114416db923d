"""Churn, revenue and risk reports over the valid subscribers."""

from pyspark.sql import DataFrame, SparkSession

from keepwatch.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds, activity_level
from keepwatch.operators import features, summaries, versions
from keepwatch.outputs import CHURN_TABLES, SUMMARY_METRICS
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.rules import parse_documents
from keepwatch.sources.store import Store

_RISK_INPUTS = ("watch_sessions_per_week", "days_since_last_login")


def summary_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summary metrics: user count, churn rate, mean watch time and active revenue."""
    metrics_df = summaries.compute_summary_metrics(
        Inputs(spark, data_dir).valid_subscribers()
    )
    return Store(spark, output_dir).write_table(SUMMARY_METRICS, metrics_df)


def _write_churn_counts(
    users: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    group_column = CHURN_TABLES[table_name]
    return Store(users.sparkSession, output_dir).write_table(
        table_name, summaries.churn_counts(users, group_column)
    )


def churn_by_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish churned and retained user counts per activity level, using the active thresholds."""
    inputs = Inputs(spark, data_dir)
    users = inputs.valid_subscribers().withColumn(
        "nivel_actividad", activity_level(inputs.thresholds)
    )
    return _write_churn_counts(users, "churn_by_activity", output_dir)


def churn_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish churned and retained user counts per country, and return them sorted by country and churn label."""
    counts = _write_churn_counts(
        Inputs(spark, data_dir).valid_subscribers(), "churn_by_country", output_dir
    )
    return counts.orderBy("country", "churned")


def churn_by_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish churned and retained user counts per subscription plan."""
    return _write_churn_counts(
        Inputs(spark, data_dir).valid_subscribers(), "churn_by_plan", output_dir
    )


def risk_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish churned and retained user counts per risk segment, using the active thresholds."""
    inputs = Inputs(spark, data_dir)
    users = features.with_risk_bands(inputs.valid_subscribers(), inputs.thresholds)
    return _write_churn_counts(users, "risk_segments", output_dir)


def retention_targets(
    spark: SparkSession, data_dir: str, per_campaign: int = 100
) -> DataFrame:
    """Return each campaign's priority contacts: its highest-value high-risk users who have not churned."""
    return summaries.retention_targets(
        Inputs(spark, data_dir).unranked_users(), per_campaign
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active, high-risk and lost monthly revenue by region, market tier and plan level."""
    return summaries.revenue_at_risk(Inputs(spark, data_dir).unranked_users())


def rule_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose risk segment would change if another usable rules document were applied."""
    inputs = Inputs(spark, data_dir)
    documents = parse_documents(inputs.table("rule_documents")).where("usable")
    return summaries.threshold_impact(
        inputs.valid_subscribers(), inputs.thresholds, documents
    )


def risk_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk segment transitions, churn and reactivations between the snapshot and the latest updates."""
    inputs = Inputs(spark, data_dir)
    updates = versions.usable_updates(inputs.table("subscriber_updates"))
    latest_updates = versions.latest_versions(
        updates.select("user_id", *versions.VERSION, *_RISK_INPUTS, "churned")
    )
    return summaries.segment_migration(inputs.valid_subscribers(), latest_updates)


def churn_by_engagement_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and revenue into ten engagement score bands, to evaluate the score for prioritising users."""
    users = Inputs(spark, data_dir).rankable_subscribers("churned", "monthly_fee")
    return summaries.churn_by_engagement_band(features.with_engagement(users))


def risk_bands(
    spark: SparkSession, data_dir: str, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each raw row's activity band, login band and risk segment. Null or negative inputs get the nan band."""
    subscribers = (
        Inputs(spark, data_dir).table("subscribers").select("user_id", *_RISK_INPUTS)
    )
    return features.with_risk_bands(subscribers, thresholds)


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's exact percentile ranks in the four behaviour columns, and their unrounded weighted sum."""
    ranked = features.with_engagement(
        Inputs(spark, data_dir).table("subscribers"), decimals=None
    )
    return ranked.select(
        "user_id", *features.ENGAGEMENT_RANKS.values(), "engagement_score"
    )


def approx_engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement scores to within 0.002, for frequent refreshes where exact ranks are too expensive."""
    users = Inputs(spark, data_dir).rankable_subscribers("user_id")
    return features.with_engagement_estimate(users).select(
        "user_id", "engagement_estimate"
    )
