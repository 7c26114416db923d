['user_id', 'age', 'gender', 'country', 'account_age_months', 'subscription_type', 'monthly_fee', 'payment_method',
 'primary_device', 'devices_used', 'favorite_genre', 'avg_watch_time_minutes', 'watch_sessions_per_week',
 'binge_watch_sessions', 'completion_rate', 'rating_given', 'content_interactions', 'recommendation_click_rate',
 'days_since_last_login', 'churned']
