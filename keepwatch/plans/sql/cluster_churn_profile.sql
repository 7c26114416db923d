SELECT cluster_ml, count(*) AS usuarios,
    count(*) FILTER (churned = 'No') AS users_no, count(*) FILTER (churned = 'Yes') AS users_yes,
    users_no / usuarios AS share_no, users_yes / usuarios AS share_yes,
    avg(avg_watch_time_minutes) AS avg_watch_time, avg(days_since_last_login) AS avg_days_since_login,
    sum(dist2)::DOUBLE AS inertia
FROM {{valid_subscribers}} JOIN {{assign_nearest_centre}} USING (user_id)
GROUP BY cluster_ml
