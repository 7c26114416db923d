-- The clean users that the load makes of "records".
WITH users AS (SELECT * EXCLUDE (reason) FROM {{screened_records}} WHERE reason IS NULL),
plans AS (
    SELECT * FROM (SELECT DISTINCT * FROM subscription_plans)
    QUALIFY count(*) OVER (PARTITION BY subscription_type) = 1),
regions AS (SELECT * FROM (SELECT DISTINCT * FROM country_regions) QUALIFY count(*) OVER (PARTITION BY country) = 1),
genres AS (
    SELECT * FROM (SELECT DISTINCT favorite_genre, genre_priority_score, campaign FROM {{load_business_rules}})
    QUALIFY count(*) OVER (PARTITION BY favorite_genre) = 1)
SELECT ranked.* EXCLUDE (sessions_pct, completion_pct, click_pct, interactions_pct, engagement_score, rules),
    coalesce(plans.plan_level, 0) AS plan_level,
    coalesce(regions.region, 'Unknown') AS region,
    coalesce(regions.market_tier, 'Unknown') AS market_tier,
    coalesce(genres.genre_priority_score, median(genres.genre_priority_score) OVER ()) AS genre_priority_score,
    coalesce(genres.campaign, 'Campaña general') AS campaign,
    (churned = 'Yes')::INTEGER AS churned_binary,
    CASE WHEN watch_sessions_per_week <= rules.low_sessions_threshold THEN 'Baja'
         WHEN watch_sessions_per_week <= rules.high_sessions_threshold THEN 'Media'
         ELSE 'Alta' END AS nivel_actividad,
    CASE WHEN days_since_last_login <= rules.inactive_days_medium THEN 'Reciente'
         WHEN days_since_last_login <= rules.inactive_days_high THEN 'Medio'
         ELSE 'Alto' END AS riesgo_login,
    round_even(ranked.engagement_score * 10000, 0) / 10000 AS engagement_score,
    CASE WHEN churned = 'Yes' THEN 0 ELSE monthly_fee END AS estimated_monthly_revenue,
    round_even(account_age_months * monthly_fee * 100, 0) / 100 AS account_value_score,
    CASE WHEN riesgo_login = 'Alto' OR nivel_actividad = 'Baja' THEN 'Riesgo alto'
         WHEN riesgo_login = 'Medio' OR nivel_actividad = 'Media' THEN 'Riesgo medio'
         ELSE 'Riesgo bajo' END AS churn_risk_segment
FROM (SELECT *, (SELECT r FROM {{rules_in_force}} AS r) AS rules FROM {{ranked_users}}) AS ranked
LEFT JOIN plans USING (subscription_type)
LEFT JOIN regions USING (country)
LEFT JOIN genres USING (favorite_genre)
