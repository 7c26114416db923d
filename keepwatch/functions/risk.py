"""Activity bands, inactivity bands and rule-based churn risk segments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output labels for the bands (ordered from lowest to highest value) and the risk segments.
ACTIVITY_LEVELS = ("Baja", "Media", "Alta")
LOGIN_RISKS = ("Reciente", "Medio", "Alto")
UNKNOWN_BAND = "nan"
RISK_SEGMENTS = ("Riesgo alto", "Riesgo medio", "Riesgo bajo")
HIGH_RISK, MEDIUM_RISK, LOW_RISK = RISK_SEGMENTS


@dataclass(frozen=True)
class RiskThresholds:
    """Inclusive upper bounds of the two lower bands. Defaults apply to values missing from the business rules."""

    low_sessions_threshold: int = 4
    high_sessions_threshold: int = 12
    inactive_days_medium: int = 10
    inactive_days_high: int = 21

    def are_in_order(self) -> bool:
        """Return whether each lower threshold is less than or equal to its upper threshold."""
        sessions_in_order = self.low_sessions_threshold <= self.high_sessions_threshold
        return (
            sessions_in_order and self.inactive_days_medium <= self.inactive_days_high
        )


DEFAULT_THRESHOLDS = RiskThresholds()


def _assign_band(
    col_name: str, low_max: int, medium_max: int, labels: tuple[str, str, str]
) -> Column:
    return F.expr(
        f"""CASE WHEN {col_name} IS NULL OR {col_name} < 0 THEN '{UNKNOWN_BAND}'
                 WHEN {col_name} <= {low_max} THEN '{labels[0]}'
                 WHEN {col_name} <= {medium_max} THEN '{labels[1]}'
                 ELSE '{labels[2]}' END"""
    )


def activity_level(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Assign an activity band based on weekly session count."""
    low = thresholds.low_sessions_threshold
    high = thresholds.high_sessions_threshold
    return _assign_band("watch_sessions_per_week", low, high, ACTIVITY_LEVELS)


def login_risk(limits: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Assign an inactivity band based on days since the last login."""
    return _assign_band(
        "days_since_last_login",
        limits.inactive_days_medium,
        limits.inactive_days_high,
        LOGIN_RISKS,
    )


def study_activity_level() -> Column:
    """Assign the activity band used by the model study: 1-6, 7-12 or 13-20 weekly sessions, otherwise null."""
    in_range = F.col("watch_sessions_per_week").between(1, 20)
    return F.when(
        in_range, _assign_band("watch_sessions_per_week", 6, 12, ACTIVITY_LEVELS)
    )


def _assign_segment(high: str, medium: str) -> Column:
    return F.expr(
        f"CASE WHEN {high} THEN '{HIGH_RISK}' WHEN {medium} THEN '{MEDIUM_RISK}' ELSE '{LOW_RISK}' END"
    )


def risk_segment_from_bands() -> Column:
    """Assign a risk segment from the riskier of the login and activity bands. Unknown bands do not increase risk."""
    return _assign_segment(
        high="riesgo_login = 'Alto' OR nivel_actividad = 'Baja'",
        medium="riesgo_login = 'Medio' OR nivel_actividad = 'Media'",
    )


def _low_activity_sql(days_threshold: int | str, sessions_threshold: int | str) -> str:
    return f"days_since_last_login > {days_threshold} OR watch_sessions_per_week <= {sessions_threshold}"


def risk_segment(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Assign a risk segment directly from weekly sessions and inactive days. Assumes the record is valid."""
    return _assign_segment(
        high=_low_activity_sql(
            thresholds.inactive_days_high, thresholds.low_sessions_threshold
        ),
        medium=_low_activity_sql(
            thresholds.inactive_days_medium, thresholds.high_sessions_threshold
        ),
    )


def risk_segment_from_thresholds(struct_col: str) -> Column:
    """Compute ``risk_segment`` using per-row thresholds from a struct column."""
    return _assign_segment(
        high=_low_activity_sql(
            f"{struct_col}.inactive_days_high", f"{struct_col}.low_sessions_threshold"
        ),
        medium=_low_activity_sql(
            f"{struct_col}.inactive_days_medium",
            f"{struct_col}.high_sessions_threshold",
        ),
    )


def churn_rules(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return the business heuristics as boolean churn predictions, keyed by rule name."""
    return {
        "inactive": F.col("days_since_last_login") > thresholds.inactive_days_high,
        "low_activity": F.col("watch_sessions_per_week")
        <= thresholds.low_sessions_threshold,
        "high_risk": risk_segment(thresholds) == HIGH_RISK,
        "any_risk": risk_segment(thresholds) != LOW_RISK,
    }


def has_churned() -> Column:
    """Return whether the user has churned."""
    return F.expr("churned = 'Yes'")


def active_fee() -> Column:
    """Return the monthly fee for retained users, otherwise 0."""
    return F.expr("IF(churned = 'No', monthly_fee, 0D)")
