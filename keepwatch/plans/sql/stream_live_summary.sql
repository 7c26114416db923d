SELECT country, count(*) AS total_users, count(*) FILTER (churned = 'Yes') AS churn_users,
    churn_users / total_users AS churn_rate, avg(avg_watch_time_minutes) AS avg_watch_time,
    sum(if(churned = 'No', monthly_fee, 0)) AS estimated_active_revenue
FROM {{upsert_subscribers}}
GROUP BY country
