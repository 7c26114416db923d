SELECT filter_id, count(user_id) AS usuarios, 100 * avg((churned = 'Yes')::INTEGER) AS churn_rate_pct,
    avg(avg_watch_time_minutes) AS avg_watch_time,
    coalesce(sum(monthly_fee) FILTER (churned = 'No'), 0) AS active_revenue
FROM dashboard_filters LEFT JOIN {{valid_subscribers}} ON {{is_selected}}
GROUP BY filter_id
