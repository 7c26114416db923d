SELECT user_id, watch_sessions_per_week, days_since_last_login,
    CASE WHEN watch_sessions_per_week > 12 THEN 'Alta' WHEN watch_sessions_per_week > 4 THEN 'Media'
         WHEN watch_sessions_per_week >= 0 THEN 'Baja' ELSE 'nan' END AS nivel_actividad,
    CASE WHEN days_since_last_login > 21 THEN 'Alto' WHEN days_since_last_login > 10 THEN 'Medio'
         WHEN days_since_last_login >= 0 THEN 'Reciente' ELSE 'nan' END AS riesgo_login,
    CASE WHEN riesgo_login = 'Alto' OR nivel_actividad = 'Baja' THEN 'Riesgo alto'
         WHEN riesgo_login = 'Medio' OR nivel_actividad = 'Media' THEN 'Riesgo medio'
         ELSE 'Riesgo bajo' END AS churn_risk_segment
FROM subscribers
