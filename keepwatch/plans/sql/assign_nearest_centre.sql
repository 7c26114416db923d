SELECT user_id, list_position(gaps, list_min(gaps)) - 1 AS cluster_ml, list_min(gaps) AS dist2
FROM (
    SELECT user_id,
        [(x - c[1]) * (x - c[1]) + (y - c[2]) * (y - c[2]) + (z - c[3]) * (z - c[3])
         FOR c IN [[6, 40, 20], [10, 15, 40], [15, 10, 62]]] AS gaps
    FROM (
        SELECT user_id, watch_sessions_per_week::BIGINT AS x, days_since_last_login::BIGINT AS y,
            content_interactions::BIGINT AS z
        FROM {{valid_subscribers}}))
