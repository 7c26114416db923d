"""Published summary tables and business reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.functions.numbers import to_decimal_amount
from keepwatch.functions.risk import (
    HIGH_RISK,
    RiskThresholds,
    active_fee,
    has_churned,
    risk_segment,
    risk_segment_from_thresholds,
)
from keepwatch.operators.top import top_n_per_group
from keepwatch.outputs import CHURN_TABLES, SUMMARY_METRICS
from keepwatch.runtime import coalesce_if_small, materialize


def _aggregate_by_dimensions(users: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate user count, watch minutes and active revenue by ``dimensions`` and churn label."""
    return users.groupBy(*dimensions, "churned").agg(
        F.count("*").alias("users"),
        F.sum(to_decimal_amount(F.col("avg_watch_time_minutes"))).alias("minutes"),
        F.sum(to_decimal_amount(active_fee())).alias("revenue"),
    )


def compute_summary_metrics(users: DataFrame) -> DataFrame:
    """Return one row of user counts, churn rate, mean watch time and active revenue, rounded half to even."""
    return _roll_up_summary_metrics(_aggregate_by_dimensions(users))


def _roll_up_summary_metrics(aggregated: DataFrame) -> DataFrame:
    totals = aggregated.agg(
        F.zeroifnull(F.sum("users")).alias("total_users"),
        F.zeroifnull(F.sum(F.when(has_churned(), F.col("users")))).alias("churn_users"),
        F.sum("minutes").alias("minutes"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.selectExpr(
        "total_users",
        "churn_users",
        "total_users - churn_users AS no_churn_users",
        "bround(try_divide(churn_users, total_users), 4) AS churn_rate",
        "double(bround(try_divide(minutes, total_users), 2)) AS avg_watch_time",
        "coalesce(double(bround(revenue, 2)), 0D) AS estimated_active_revenue",
    )


def churn_counts(users: DataFrame, column: str) -> DataFrame:
    """Count users by ``column`` and churn label, sorted by the same keys."""
    return (
        users.groupBy(column, "churned")
        .agg(F.count("*").alias("users"))
        .orderBy(column, "churned")
    )


def churn_rates(users: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Compute total users, retained and churned counts and rates, and ``extra_aggs`` per value of ``column``."""
    user_count = F.count("*")
    churned_count = F.count_if(has_churned())
    return users.groupBy(column).agg(
        user_count.alias("usuarios"),
        (user_count - churned_count).alias("users_no"),
        churned_count.alias("users_yes"),
        ((user_count - churned_count) / user_count).alias("share_no"),
        (churned_count / user_count).alias("share_yes"),
        *extra_aggs,
    )


def summary_tables(clean_users: DataFrame) -> dict[str, DataFrame]:
    """Build the five summary tables that the load job publishes, from a single aggregation of the clean users."""
    aggregated = coalesce_if_small(
        materialize(_aggregate_by_dimensions(clean_users, *CHURN_TABLES.values()))
    )
    churn_tables = {
        table: aggregated.groupBy(column, "churned")
        .agg(F.sum("users").alias("users"))
        .orderBy(column, "churned")
        for table, column in CHURN_TABLES.items()
    }
    return {SUMMARY_METRICS: _roll_up_summary_metrics(aggregated)} | churn_tables


def retention_targets(users: DataFrame, limit_per_campaign: int) -> DataFrame:
    """Return each campaign's most valuable high-risk users who have not churned."""
    candidates = users.where(
        ~has_churned() & (F.col("churn_risk_segment") == HIGH_RISK)
    )
    targets = top_n_per_group(
        candidates,
        ["campaign"],
        [F.desc("account_value_score"), "user_id"],
        limit_per_campaign,
    )
    detail_columns = (
        "user_id",
        "country",
        "account_value_score",
        "monthly_fee",
        "days_since_last_login",
    )
    return targets.selectExpr("campaign", "place AS priority", *detail_columns)


def revenue_at_risk(users: DataFrame) -> DataFrame:
    """Compute active, high-risk and lost monthly revenue per region, market tier and plan level."""
    at_risk_fee = F.when(
        F.col("churn_risk_segment") == HIGH_RISK, active_fee()
    ).otherwise(0.0)
    return (
        users.groupBy("region", "market_tier", "plan_level")
        .agg(
            F.count("*").alias("users"),
            F.sum(active_fee()).alias("active_revenue"),
            F.sum(at_risk_fee).alias("revenue_at_risk"),
            F.sum(F.col("monthly_fee") - active_fee()).alias("lost_revenue"),
        )
        .withColumn("risk_share", F.try_divide("revenue_at_risk", "active_revenue"))
    )


def churn_by_engagement_band(users: DataFrame) -> DataFrame:
    """Compute churn, revenue and cumulative share of churn for ten equal-width engagement score bands."""
    band = F.expr(
        "int(least(bigint(rint(engagement_score * 10000)) div 1000, 9)) AS band"
    )
    bands = users.groupBy(band).agg(
        F.count("*").alias("users"),
        F.count_if(has_churned()).alias("churn_users"),
        F.sum(active_fee()).alias("active_revenue"),
    )
    # The unpartitioned window spans at most ten rows.
    cumulative_window = Window.orderBy("band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churned_count = F.sum("churn_users")
    return bands.select(
        "band",
        "users",
        "churn_users",
        F.expr("churn_users / users AS churn_rate"),
        "active_revenue",
        F.try_divide(
            churned_count.over(cumulative_window), churned_count.over(total_window)
        ).alias("churn_captured"),
    )


def threshold_impact(
    users: DataFrame, current: RiskThresholds, versions: DataFrame
) -> DataFrame:
    """Count users by risk segment under the current thresholds and under the ``thresholds`` of each ``try_order``.

    Valid users have at most 101 x 366 distinct (sessions, days since login) pairs. Their counts are attached to each
    version as one bounded array via a scalar subquery, so any number of versions can be evaluated with no per-user cost.
    """
    counts = users.groupBy("watch_sessions_per_week", "days_since_last_login").agg(
        F.count("*").alias("users"), F.count_if(has_churned()).alias("churn_users")
    )
    return (
        versions.select(
            "try_order",
            "thresholds",
            counts.select(F.collect_list(F.struct("*"))).scalar().alias("cells"),
        )
        .select("try_order", "thresholds", F.inline("cells"))
        .withColumns(
            {
                "current_segment": risk_segment(current),
                "new_segment": risk_segment_from_thresholds("thresholds"),
            }
        )
        .groupBy("try_order", "current_segment", "new_segment")
        .agg(F.sum("users").alias("users"), F.sum("churn_users").alias("churn_users"))
    )


def segment_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count risk segment transitions between each user's previous and current record. Either may be missing."""

    def select_status(records: DataFrame, alias: str) -> DataFrame:
        return records.select(
            "user_id", F.struct(risk_segment().alias("segment"), "churned").alias(alias)
        )

    return (
        select_status(previous, "was")
        .join(select_status(current, "now"), "user_id", "full")
        .groupBy(
            F.expr("coalesce(was.segment, 'new') AS from_segment"),
            F.expr("coalesce(now.segment, was.segment) AS to_segment"),
        )
        .agg(
            F.expr("count(*) AS users"),
            F.expr(
                "count_if(was.churned = 'No' AND now.churned = 'Yes') AS newly_churned"
            ),
            F.expr("count_if(was.churned = 'Yes' AND now.churned = 'No') AS won_back"),
        )
    )
