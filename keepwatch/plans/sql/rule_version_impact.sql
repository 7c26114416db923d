WITH segmented AS (
    SELECT user_id, churned, rules.try_order,
        CASE WHEN days_since_last_login > rules.inactive_days_high
                  OR watch_sessions_per_week <= rules.low_sessions_threshold THEN 'Riesgo alto'
             WHEN days_since_last_login > rules.inactive_days_medium
                  OR watch_sessions_per_week <= rules.high_sessions_threshold THEN 'Riesgo medio'
             ELSE 'Riesgo bajo' END AS new_segment
    FROM (
        SELECT *, unnest((SELECT list(r) FROM (SELECT * EXCLUDE (document) FROM {{usable_rules}}) AS r)) AS rules
        FROM {{valid_subscribers}}))
SELECT try_order, current_segment, new_segment, count(*) AS users, count(*) FILTER (churned = 'Yes') AS churn_users
FROM (SELECT *, first(new_segment) OVER (PARTITION BY user_id ORDER BY try_order) AS current_segment FROM segmented)
GROUP BY ALL
