WITH filled AS (
    SELECT file_id, line_no,
        map_from_entries(list((column_name, field))) AS texts,
        map_from_entries(list((column_name, trim(field))) FILTER (is_integer)) AS integers,
        map_from_entries(list((column_name, trim(field))) FILTER (is_number)) AS numbers
    FROM {{filled_fields}}
    GROUP BY ALL)
SELECT file_id, line_no,
    try_cast(integers['user_id'] AS BIGINT) AS user_id,
    try_cast(integers['age'] AS INTEGER) AS age,
    texts['gender'] AS gender,
    texts['country'] AS country,
    try_cast(integers['account_age_months'] AS INTEGER) AS account_age_months,
    texts['subscription_type'] AS subscription_type,
    try_cast(numbers['monthly_fee'] AS DOUBLE) AS monthly_fee,
    texts['payment_method'] AS payment_method,
    texts['primary_device'] AS primary_device,
    try_cast(integers['devices_used'] AS INTEGER) AS devices_used,
    texts['favorite_genre'] AS favorite_genre,
    try_cast(numbers['avg_watch_time_minutes'] AS DOUBLE) AS avg_watch_time_minutes,
    try_cast(integers['watch_sessions_per_week'] AS INTEGER) AS watch_sessions_per_week,
    try_cast(integers['binge_watch_sessions'] AS INTEGER) AS binge_watch_sessions,
    try_cast(numbers['completion_rate'] AS DOUBLE) AS completion_rate,
    try_cast(numbers['rating_given'] AS DOUBLE) AS rating_given,
    try_cast(integers['content_interactions'] AS INTEGER) AS content_interactions,
    try_cast(numbers['recommendation_click_rate'] AS DOUBLE) AS recommendation_click_rate,
    try_cast(integers['days_since_last_login'] AS INTEGER) AS days_since_last_login,
    texts['churned'] AS churned
FROM {{split_lines}} LEFT JOIN filled USING (file_id, line_no)
WHERE NOT is_header AND NOT is_malformed AND list_has_all(names, {{required_columns}})
