-- The largest first page of the users who have left.
SELECT user_id, age, country, subscription_type, favorite_genre, nivel_actividad, riesgo_login, churned,
    engagement_score
FROM {{etl_clean_users}}
WHERE churned = 'Yes'
ORDER BY user_id
LIMIT 500
