SELECT filter_id, panel, label, churned, count(*) AS usuarios
FROM (
    SELECT filter_id, churned, 'all' AS churn, nivel_actividad AS activity, churn_risk_segment AS risk, campaign
    FROM dashboard_filters JOIN {{etl_clean_users}} ON {{is_selected}})
UNPIVOT (label FOR panel IN (churn, activity, risk, campaign))
GROUP BY ALL
