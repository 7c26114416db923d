-- The risk segment under the default thresholds.
CASE WHEN days_since_last_login > 21 OR watch_sessions_per_week <= 4 THEN 'Riesgo alto'
     WHEN days_since_last_login > 10 OR watch_sessions_per_week <= 12 THEN 'Riesgo medio'
     ELSE 'Riesgo bajo' END
