WITH users AS {{subscriber_rows}}
SELECT user_id, sessions_pct, completion_pct, click_pct, interactions_pct, engagement_score FROM {{ranked_users}}
