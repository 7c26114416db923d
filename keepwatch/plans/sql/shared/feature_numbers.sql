[age, account_age_months, monthly_fee, devices_used, avg_watch_time_minutes, watch_sessions_per_week,
 binge_watch_sessions, completion_rate, rating_given, content_interactions, recommendation_click_rate,
 days_since_last_login]
