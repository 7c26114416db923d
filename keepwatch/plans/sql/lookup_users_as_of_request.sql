WITH versions AS (
    SELECT *, 'update' AS source FROM {{usable_updates}}
    UNION ALL BY NAME
    SELECT *, 'snapshot' AS source, '-infinity'::TIMESTAMPTZ AS changed_at, changed_at AS received_at
    FROM {{valid_subscribers}}),
winners AS (
    SELECT DISTINCT user_id, received_at,
        max(struct_pack(changed_at, update_id, source, subscription_type, watch_sessions_per_week,
                        days_since_last_login, churned)) OVER (PARTITION BY user_id ORDER BY received_at) AS seen
    FROM versions)
SELECT request_id, calls.user_id, coalesce(seen.source, 'none') AS source, seen.update_id, seen.subscription_type,
    seen.watch_sessions_per_week, seen.days_since_last_login, seen.churned
FROM (SELECT DISTINCT * FROM prediction_requests) AS calls
ASOF LEFT JOIN winners ON calls.user_id = winners.user_id AND requested_at >= received_at
