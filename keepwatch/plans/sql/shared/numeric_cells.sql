-- One row per raw subscriber row and numeric column. A value that is not finite is null.
-- A row of nulls is added, so that an empty table still names every column.
SELECT churned, column_name, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (FROM subscribers UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    age, account_age_months, monthly_fee, devices_used, avg_watch_time_minutes, watch_sessions_per_week,
    binge_watch_sessions, completion_rate, rating_given, content_interactions, recommendation_click_rate,
    days_since_last_login))
