SELECT region, market_tier, plan_level, count(*) AS users,
    sum(if(churned = 'No', monthly_fee, 0)) AS active_revenue,
    sum(if(churned = 'No' AND churn_risk_segment = 'Riesgo alto', monthly_fee, 0)) AS revenue_at_risk,
    sum(if(churned = 'Yes', monthly_fee, 0)) AS lost_revenue,
    revenue_at_risk / nullif(active_revenue, 0) AS risk_share
FROM {{etl_clean_users}}
GROUP BY region, market_tier, plan_level
