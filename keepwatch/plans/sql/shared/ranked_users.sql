-- The rows of "users" with their four percentile ranks and the unrounded engagement score.
SELECT *, sessions_pct * 0.35 + completion_pct * 0.25 + click_pct * 0.2 + interactions_pct * 0.2 AS engagement_score
FROM (
    SELECT *,
        CASE WHEN watch_sessions_per_week IS NOT NULL THEN
            (rank() OVER s + count(*) OVER s) / 2 / count(watch_sessions_per_week) OVER () END AS sessions_pct,
        CASE WHEN completion_rate IS NOT NULL THEN
            (rank() OVER c + count(*) OVER c) / 2 / count(completion_rate) OVER () END AS completion_pct,
        CASE WHEN recommendation_click_rate IS NOT NULL THEN
            (rank() OVER r + count(*) OVER r) / 2 / count(recommendation_click_rate) OVER () END AS click_pct,
        CASE WHEN content_interactions IS NOT NULL THEN
            (rank() OVER i + count(*) OVER i) / 2 / count(content_interactions) OVER () END AS interactions_pct
    FROM users
    WINDOW s AS (ORDER BY watch_sessions_per_week NULLS LAST), c AS (ORDER BY completion_rate NULLS LAST),
           r AS (ORDER BY recommendation_click_rate NULLS LAST), i AS (ORDER BY content_interactions NULLS LAST))
