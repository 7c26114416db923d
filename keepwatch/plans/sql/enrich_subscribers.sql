SELECT s.user_id, s.subscription_type, s.country, s.favorite_genre,
    coalesce(p.plan_level, 0) AS plan_level,
    coalesce(r.region, 'Unknown') AS region,
    coalesce(r.market_tier, 'Unknown') AS market_tier,
    coalesce(g.genre_priority_score, median(g.genre_priority_score) OVER ()) AS genre_priority_score,
    coalesce(g.campaign, 'Campaña general') AS campaign
FROM subscribers AS s
LEFT JOIN subscription_plans AS p ON s.subscription_type IS NOT DISTINCT FROM p.subscription_type
LEFT JOIN country_regions AS r ON s.country IS NOT DISTINCT FROM r.country
LEFT JOIN {{load_business_rules}} AS g ON s.favorite_genre IS NOT DISTINCT FROM g.favorite_genre
