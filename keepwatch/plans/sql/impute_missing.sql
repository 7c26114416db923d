WITH modes AS (SELECT place, first(value ORDER BY users DESC, value) AS mode FROM {{learnt_levels}} GROUP BY place),
updates AS (
    SELECT DISTINCT update_id, [if(isfinite(x), x, NULL) FOR x IN {{feature_numbers}}] AS numbers,
        {{feature_texts}} AS texts,
        (SELECT list(median ORDER BY place) FROM {{learnt_numbers}}) AS medians,
        (SELECT list(mode ORDER BY place) FROM modes) AS modes
    FROM subscriber_updates),
filled AS (
    SELECT update_id, [coalesce(numbers[i], medians[i]) FOR i IN range(1, 13)] AS n,
        [coalesce(texts[i], modes[i]) FOR i IN range(1, 7)] AS t,
        (18 - list_count(numbers) - list_count(texts))::INTEGER AS filled_count
    FROM updates)
SELECT update_id, n[1] AS age, t[1] AS gender, t[2] AS country, n[2] AS account_age_months, t[3] AS subscription_type,
    n[3] AS monthly_fee, t[4] AS payment_method, t[5] AS primary_device, n[4] AS devices_used, t[6] AS favorite_genre,
    n[5] AS avg_watch_time_minutes, n[6] AS watch_sessions_per_week, n[7] AS binge_watch_sessions,
    n[8] AS completion_rate, n[9] AS rating_given, n[10] AS content_interactions, n[11] AS recommendation_click_rate,
    n[12] AS days_since_last_login, filled_count
FROM filled
