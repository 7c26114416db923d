"""Listing and looking up users."""

from pyspark.sql import DataFrame, SparkSession

from keepwatch.operators import features, requests, versions
from keepwatch.operators.enrichment import enrich
from keepwatch.sources.inputs import Inputs

_RAW_COLUMNS = (
    "user_id",
    "country",
    "subscription_type",
    "favorite_genre",
    "days_since_last_login",
    "churned",
)
_PROFILE_COLUMNS = (
    "country",
    "region",
    "plan_level",
    "campaign",
    "churn_risk_segment",
    "engagement_score",
    "churned",
)
_AUDITED_COLUMNS = (
    "subscription_type",
    "watch_sessions_per_week",
    "days_since_last_login",
    "churned",
)


def list_users(
    spark: SparkSession,
    data_dir: str,
    churned: str | None = None,
    limit: int = requests.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the first page of clean users sorted by ID, optionally filtered by churn label. Page size is 1 to 500."""
    requests.validate_page_size(limit)
    inputs = Inputs(spark, data_dir)
    valid_users = inputs.rankable_subscribers(*_RAW_COLUMNS, "age")
    page = features.with_engagement(
        requests.get_first_page(valid_users, churned, limit), among=valid_users
    )
    return (
        features.with_risk_bands(page, inputs.thresholds)
        .select(*requests.PAGE_COLUMNS)
        .orderBy("user_id")
    )


def list_churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of churned users, using the maximum page size."""
    return list_users(spark, data_dir, "Yes", requests.MAX_PAGE_SIZE)


def lookup_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction request to its clean user record, flagging requests for unknown users."""
    inputs = Inputs(spark, data_dir)
    ranked = features.with_engagement(inputs.rankable_subscribers(*_RAW_COLUMNS))
    profiles = features.with_risk_bands(
        enrich(ranked, inputs.lookups.screened(), None), inputs.thresholds
    )
    return requests.join_requests_to_users(
        inputs.table("prediction_requests"), profiles, _PROFILE_COLUMNS
    )


def lookup_users_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction request to the user's record as of the request time, to audit past predictions."""
    inputs = Inputs(spark, data_dir)
    request_log = inputs.table("prediction_requests")
    updates = inputs.table("subscriber_updates")
    return versions.versions_at_request(
        request_log, inputs.valid_subscribers(), updates, _AUDITED_COLUMNS
    )
