WITH cells AS (
    SELECT * FROM {{subscriber_rows}} UNPIVOT INCLUDE NULLS (cell FOR checked IN (
        age, account_age_months, monthly_fee, avg_watch_time_minutes, watch_sessions_per_week, completion_rate,
        rating_given, recommendation_click_rate, days_since_last_login)))
SELECT column_name, check_no, low, high,
    count(*) FILTER (cell < low) AS below,
    count(*) FILTER (cell > high) AS above,
    count(checked) - count(cell) AS missing,
    below + above + missing AS violations
FROM {{legal_ranges}} LEFT JOIN cells ON checked = column_name
GROUP BY column_name, check_no, low, high
