WITH listed AS (
    SELECT 'plans' AS lookup_name, subscription_type AS key_value, count(*) AS entries, count(DISTINCT p) AS versions
    FROM subscription_plans AS p GROUP BY ALL
    UNION ALL
    SELECT 'regions', country, count(*), count(DISTINCT r) FROM country_regions AS r GROUP BY ALL
    UNION ALL
    SELECT 'genres', favorite_genre, count(*), count(DISTINCT (genre_priority_score, campaign))
    FROM {{load_business_rules}} GROUP BY ALL),
used AS (
    SELECT lookup_name, key_value, count(*) AS uses
    FROM (SELECT subscription_type AS plans, country AS regions, favorite_genre AS genres FROM subscribers)
    UNPIVOT (key_value FOR lookup_name IN (plans, regions, genres))
    GROUP BY ALL)
SELECT lookup_name, key_value, coalesce(uses, 0) AS subscriber_rows, coalesce(entries, 0) AS lookup_rows,
    CASE WHEN entries IS NULL THEN 'absent' WHEN versions > 1 THEN 'ambiguous' WHEN entries > 1 THEN 'repeated'
         WHEN uses IS NULL THEN 'unused' ELSE 'matched' END AS status
FROM listed FULL JOIN used USING (lookup_name, key_value)
WHERE key_value IS NOT NULL
