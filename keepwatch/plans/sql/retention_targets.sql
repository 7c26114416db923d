SELECT campaign,
    (row_number() OVER (PARTITION BY campaign ORDER BY account_value_score DESC, user_id))::INTEGER AS priority,
    user_id, country, account_value_score, monthly_fee, days_since_last_login
FROM {{etl_clean_users}}
WHERE churned = 'No' AND churn_risk_segment = 'Riesgo alto'
QUALIFY priority <= 100
