SELECT * FROM (VALUES
    ('age', 1, 13, 100), ('account_age_months', 2, 0, 240), ('monthly_fee', 3, 0, 100),
    ('avg_watch_time_minutes', 4, 0, 1000), ('watch_sessions_per_week', 5, 0, 100), ('completion_rate', 6, 0, 100),
    ('rating_given', 7, 0, 5), ('recommendation_click_rate', 8, 0, 100), ('days_since_last_login', 9, 0, 365)
) AS ranges (column_name, check_no, low, high)
