"""Single-user lookups, user pagination and batch processing of request logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.errors import UserNotFoundError
from keepwatch.operators.joins import lookup
from keepwatch.runtime import create_local_df, materialize_with_stats

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 500
PAGE_COLUMNS = (
    "user_id",
    "age",
    "country",
    "subscription_type",
    "favorite_genre",
    "nivel_actividad",
    "riesgo_login",
    "churned",
    "engagement_score",
)
CHURN_ENDPOINT = "predict-churn"
WATCH_TIME_ENDPOINT = "predict-watch-time"


def validate_page_size(limit: int) -> None:
    """Raise ``ValueError`` unless the page size is between 1 and ``MAX_PAGE_SIZE``."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(
            f"The page size must be between 1 and {MAX_PAGE_SIZE}, not {limit}."
        )


def get_first_page(
    users: DataFrame, churned: str | None = None, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` users by ID. No filter is applied if ``churned`` is empty or None."""
    validate_page_size(limit)
    filtered_df = users.where(F.col("churned") == churned) if churned else users
    return filtered_df.orderBy("user_id").limit(limit)


def get_user_by_id(users: DataFrame, user_id: int) -> DataFrame:
    """Return the row for ``user_id``. Raises ``UserNotFoundError`` if there is none."""
    rows = users.where(F.col("user_id") == user_id).take(1)
    if not rows:
        raise UserNotFoundError(f"There is no user {user_id}.")
    return create_local_df(users.sparkSession, rows, users.schema)


def join_requests_to_users(
    requests: DataFrame, users: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct request with a ``found`` flag and the matching user's ``columns``."""
    distinct_requests = requests.select("request_id", "user_id").distinct()
    user_lookup = materialize_with_stats(
        users.selectExpr("user_id", "true AS found", *columns)
    )
    joined_df = lookup(distinct_requests, user_lookup, "user_id", skew_from=requests)
    return joined_df.selectExpr(
        "request_id", "user_id", "found IS NOT NULL AS found", *columns
    )


def build_prediction_responses(
    requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each distinct request with its ``status`` and, if that is ``ok``, the prediction for its endpoint.

    ``predictions`` has one row per user, with the structs ``churn`` and ``watch_time``.
    """
    distinct_requests = requests.select("request_id", "user_id", "endpoint").distinct()
    responses = lookup(
        distinct_requests,
        materialize_with_stats(predictions),
        "user_id",
        skew_from=requests,
    ).selectExpr(
        *distinct_requests.columns,
        f"""CASE WHEN (endpoint IN ('{CHURN_ENDPOINT}', '{WATCH_TIME_ENDPOINT}')) IS NOT TRUE THEN 'unknown_endpoint'
                 WHEN churn IS NULL THEN 'unknown_user'
                 ELSE 'ok' END AS status""",
        f"IF(endpoint = '{CHURN_ENDPOINT}', churn, NULL) AS churn",
        f"IF(endpoint = '{WATCH_TIME_ENDPOINT}', watch_time, NULL) AS watch_time",
    )
    return responses.selectExpr(
        *distinct_requests.columns,
        "status",
        "coalesce(churn.modelo, watch_time.modelo) AS modelo",
        "churn.prediccion_churn",
        "churn.probabilidad_churn",
        "watch_time.avg_watch_time_minutes_predicho",
    )
