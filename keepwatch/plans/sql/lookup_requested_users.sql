SELECT DISTINCT request_id, calls.user_id, users.user_id IS NOT NULL AS found,
    country, region, plan_level, campaign, churn_risk_segment, engagement_score, churned
FROM prediction_requests AS calls LEFT JOIN {{etl_clean_users}} AS users ON calls.user_id = users.user_id
