SELECT * EXCLUDE (user_id),
    CASE WHEN watch_sessions_per_week BETWEEN 1 AND 6 THEN 'Baja'
         WHEN watch_sessions_per_week BETWEEN 7 AND 12 THEN 'Media'
         WHEN watch_sessions_per_week BETWEEN 13 AND 20 THEN 'Alta' END AS nivel_actividad
FROM {{subscriber_rows}}
