SELECT *, sum(churn_users) OVER (ORDER BY band) / nullif(sum(churn_users) OVER (), 0) AS churn_captured
FROM (
    SELECT least(floor(engagement_score::DECIMAL(5, 4) * 10), 9)::INTEGER AS band, count(*) AS users,
        sum(churned_binary)::BIGINT AS churn_users, avg(churned_binary) AS churn_rate,
        sum(estimated_monthly_revenue) AS active_revenue
    FROM {{etl_clean_users}}
    GROUP BY band)
