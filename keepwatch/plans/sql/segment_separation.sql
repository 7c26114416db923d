WITH points AS (
    SELECT segment, [watch_sessions_per_week, completion_rate, days_since_last_login, recommendation_click_rate,
                     content_interactions] AS point
    FROM {{standardize_numeric}}
    JOIN (SELECT user_id, {{default_segment}} AS segment FROM {{valid_subscribers}}) USING (user_id)),
centres AS (
    SELECT segment, [avg(point[1]), avg(point[2]), avg(point[3]), avg(point[4]), avg(point[5])] AS centre
    FROM points
    GROUP BY segment),
clusters AS (
    SELECT segment, centre, count(*) AS size, avg(list_distance(point, centre)) AS spread,
        sum(list_distance(point, centre) ** 2) AS squares
    FROM points JOIN centres USING (segment)
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT max((own.spread + other.spread) / list_distance(own.centre, other.centre))
               FROM clusters AS other WHERE other.segment != own.segment) AS worst_ratio
    FROM clusters AS own)
SELECT coalesce(sum(size), 0)::BIGINT AS users, count(*)::INTEGER AS segments, coalesce(sum(squares), 0) AS inertia,
    avg(worst_ratio) AS davies_bouldin,
    sum(size * list_dot_product(centre, centre)) * (users - segments) / nullif((segments - 1) * inertia, 0)
        AS calinski_harabasz
FROM compared
