-- The first rule that a record breaks, or null if it is legal.
CASE
    WHEN user_id IS NULL OR churned IS NULL OR list_count({{feature_texts}}) < 6
         OR len([number FOR number IN {{feature_numbers}} IF NOT isnan(number)]) < 12 THEN 'null_value'
    WHEN churned NOT IN ('Yes', 'No') THEN 'bad_churned'
    WHEN age NOT BETWEEN 13 AND 100 THEN 'range:age'
    WHEN account_age_months NOT BETWEEN 0 AND 240 THEN 'range:account_age_months'
    WHEN monthly_fee NOT BETWEEN 0 AND 100 THEN 'range:monthly_fee'
    WHEN avg_watch_time_minutes NOT BETWEEN 0 AND 1000 THEN 'range:avg_watch_time_minutes'
    WHEN watch_sessions_per_week NOT BETWEEN 0 AND 100 THEN 'range:watch_sessions_per_week'
    WHEN completion_rate NOT BETWEEN 0 AND 100 THEN 'range:completion_rate'
    WHEN rating_given NOT BETWEEN 0 AND 5 THEN 'range:rating_given'
    WHEN recommendation_click_rate NOT BETWEEN 0 AND 100 THEN 'range:recommendation_click_rate'
    WHEN days_since_last_login NOT BETWEEN 0 AND 365 THEN 'range:days_since_last_login'
END
