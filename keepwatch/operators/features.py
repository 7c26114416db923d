"""Feature engineering that transforms valid subscribers into the clean users table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.errors import MissingColumnsError, ValidationError
from keepwatch.functions.numbers import double_literal, round_scaled
from keepwatch.functions.risk import (
    DEFAULT_THRESHOLDS,
    RiskThresholds,
    active_fee,
    activity_level,
    login_risk,
    risk_segment_from_bands,
)
from keepwatch.functions.validity import churn_flag, lenient_churn_flag
from keepwatch.operators.enrichment import Lookups, enrich, median_genre_score
from keepwatch.operators.ranks import (
    with_approx_percentile_ranks,
    with_percentile_ranks,
)
from keepwatch.runtime import run_concurrently
from keepwatch.schema import CLEAN_USER_COLUMNS

# Components of the engagement score: (source column, percentile rank column, weight).
ENGAGEMENT_COMPONENTS = (
    ("watch_sessions_per_week", "sessions_pct", 0.35),
    ("completion_rate", "completion_pct", 0.25),
    ("recommendation_click_rate", "click_pct", 0.20),
    ("content_interactions", "interactions_pct", 0.20),
)
ENGAGEMENT_RANKS = {column: rank for column, rank, _ in ENGAGEMENT_COMPONENTS}


def _weighted_rank_sum() -> Column:
    return F.expr(
        " + ".join(
            f"{rank} * {double_literal(weight)}"
            for _, rank, weight in ENGAGEMENT_COMPONENTS
        )
    )


def with_engagement(
    users: DataFrame, decimals: int | None = 4, among: DataFrame | None = None
) -> DataFrame:
    """Add the four exact percentile ranks and ``engagement_score``, ranking against the superset ``among`` if given."""
    score = (
        _weighted_rank_sum()
        if decimals is None
        else round_scaled(_weighted_rank_sum(), decimals)
    )
    return with_percentile_ranks(users, ENGAGEMENT_RANKS, among).withColumn(
        "engagement_score", score
    )


def with_engagement_estimate(users: DataFrame) -> DataFrame:
    """Add ``engagement_estimate``, within 0.002 of the exact score."""
    ranked_df = with_approx_percentile_ranks(users, ENGAGEMENT_RANKS)
    return ranked_df.withColumn("engagement_estimate", _weighted_rank_sum()).drop(
        *ENGAGEMENT_RANKS.values()
    )


def with_risk_bands(
    users: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the activity band, the inactivity band and the risk segment. Accepts unvalidated rows."""
    banded_df = users.withColumns(
        {
            "nivel_actividad": activity_level(thresholds),
            "riesgo_login": login_risk(thresholds),
        }
    )
    return banded_df.withColumn("churn_risk_segment", risk_segment_from_bands())


def with_row_features(
    users: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add all row-level features, which depend only on the user's own record."""
    return with_risk_bands(users, thresholds).withColumns(
        {
            "churned_binary": churn_flag(),
            "estimated_monthly_revenue": active_fee(),
            "account_value_score": round_scaled(
                F.expr("account_age_months * monthly_fee"), 2
            ),
        }
    )


def unranked_users(
    valid_df: DataFrame, lookups: Lookups, thresholds: RiskThresholds
) -> DataFrame:
    """Build the clean users without the engagement and genre scores, which both require a full pass over all users."""
    return with_row_features(
        enrich(valid_df, lookups.screened(), None), thresholds
    ).drop("genre_priority_score")


def clean_users(
    valid_df: DataFrame,
    lookups: Lookups,
    thresholds: RiskThresholds,
    subset_df: DataFrame | None = None,
) -> DataFrame:
    """Enrich valid subscribers with lookups and all derived columns. Persist ``valid_df``, as it is read three times.

    ``subset_df`` restricts the result to a subset of ``valid_df``; any extra columns it has come first in the output.
    Ranks and the median are still computed over all users.
    """

    def prepare_enrichment_args() -> tuple[Lookups, float | None]:
        valid_lookups = lookups.screened()
        return valid_lookups, median_genre_score(valid_df, [valid_lookups.genres])

    input_df = valid_df if subset_df is None else subset_df
    scored_df, enrichment_args = run_concurrently(
        valid_df.sparkSession,
        [lambda: with_engagement(input_df, among=valid_df), prepare_enrichment_args],
    )
    extra_columns = [name for name in input_df.columns if name not in valid_df.columns]
    return with_row_features(enrich(scored_df, *enrichment_args), thresholds).select(
        *extra_columns, *CLEAN_USER_COLUMNS
    )


def with_churn_label(users: DataFrame) -> DataFrame:
    """Add ``churned_binary`` if it is missing, by leniently parsing ``churned``.

    This lets the models train on a table that was not produced by the load. Raises ``ValidationError``
    if a label is neither a recognised word nor the number 0 or 1.
    """
    if "churned_binary" in users.columns:
        return users
    if "churned" not in users.columns:
        raise MissingColumnsError(
            "Training needs a churned_binary or a churned column."
        )
    numeric_label = F.expr(
        "CASE try_cast(string(churned) AS DOUBLE) WHEN 1 THEN 1 WHEN 0 THEN 0 END"
    )
    labelled_df = users.withColumn(
        "churned_binary", F.coalesce(lenient_churn_flag(), numeric_label)
    )
    if (
        invalid_row := labelled_df.where("churned_binary IS NULL")
        .select("churned")
        .first()
    ):
        raise ValidationError(
            f"The churn label {invalid_row.churned!r} cannot be read as yes or no."
        )
    return labelled_df
