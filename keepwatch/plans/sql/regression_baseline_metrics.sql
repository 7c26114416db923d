WITH predictions AS (
    SELECT * FROM (
        SELECT avg_watch_time_minutes AS actual,
            avg(actual) OVER (PARTITION BY primary_device) AS primary_device,
            avg(actual) OVER (PARTITION BY subscription_type) AS subscription_type,
            avg(actual) OVER (PARTITION BY country) AS country,
            avg(actual) OVER (PARTITION BY binge_watch_sessions) AS binge_watch_sessions
        FROM {{valid_subscribers}})
    UNPIVOT (predicted FOR baseline IN (COLUMNS(* EXCLUDE (actual)))))
SELECT baseline, count(actual) AS users, avg(abs(actual - predicted)) AS mae,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    1 - avg((actual - predicted) ** 2) / nullif(var_pop(actual), 0) AS r2
FROM unnest(['primary_device', 'subscription_type', 'country', 'binge_watch_sessions']) AS baselines (baseline)
LEFT JOIN predictions USING (baseline)
GROUP BY baseline
