"""Column names, types and valid ranges for the input and output tables."""

from collections.abc import Mapping

SUBSCRIBER_TYPES = {
    "user_id": "bigint",
    "age": "int",
    "gender": "string",
    "country": "string",
    "account_age_months": "int",
    "subscription_type": "string",
    "monthly_fee": "double",
    "payment_method": "string",
    "primary_device": "string",
    "devices_used": "int",
    "favorite_genre": "string",
    "avg_watch_time_minutes": "double",
    "watch_sessions_per_week": "int",
    "binge_watch_sessions": "int",
    "completion_rate": "double",
    "rating_given": "double",
    "content_interactions": "int",
    "recommendation_click_rate": "double",
    "days_since_last_login": "int",
    "churned": "string",
}
SUBSCRIBER_COLUMNS = tuple(SUBSCRIBER_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in SUBSCRIBER_TYPES.items() if dtype in ("int", "double")
)
TEXT_COLUMNS = tuple(
    name for name, dtype in SUBSCRIBER_TYPES.items() if dtype == "string"
)
ATTRIBUTE_COLUMNS = tuple(
    name for name in SUBSCRIBER_COLUMNS if name not in ("user_id", "churned")
)

# Inclusive bounds for the numeric columns, in validation order.
VALID_RANGES = {
    "age": (13, 100),
    "account_age_months": (0, 240),
    "monthly_fee": (0, 100),
    "avg_watch_time_minutes": (0, 1000),
    "watch_sessions_per_week": (0, 100),
    "completion_rate": (0, 100),
    "rating_given": (0, 5),
    "recommendation_click_rate": (0, 100),
    "days_since_last_login": (0, 365),
}

CLEAN_USER_TYPES = SUBSCRIBER_TYPES | {
    "plan_level": "int",
    "region": "string",
    "market_tier": "string",
    "genre_priority_score": "double",
    "campaign": "string",
    "churned_binary": "int",
    "nivel_actividad": "string",
    "riesgo_login": "string",
    "engagement_score": "double",
    "estimated_monthly_revenue": "double",
    "account_value_score": "double",
    "churn_risk_segment": "string",
}
CLEAN_USER_COLUMNS = tuple(CLEAN_USER_TYPES)

INPUT_TYPES = {
    "subscribers": SUBSCRIBER_TYPES,
    "subscriber_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
    }
    | SUBSCRIBER_TYPES,
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "user_id": "bigint",
    },
    "subscription_plans": {"subscription_type": "string", "plan_level": "int"},
    "country_regions": {
        "country": "string",
        "region": "string",
        "market_tier": "string",
    },
    "rule_documents": {"try_order": "bigint", "origin": "string", "body": "string"},
    "dashboard_filters": {
        "filter_id": "bigint",
        "countries": "array<string>",
        "plans": "array<string>",
        "churn_values": "array<string>",
    },
}
REJECTED_UPDATE_TYPES = INPUT_TYPES["subscriber_updates"] | {"reason": "string"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
