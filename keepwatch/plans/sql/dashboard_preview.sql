SELECT filter_id, users.*
FROM dashboard_filters JOIN {{etl_clean_users}} AS users ON {{is_selected}}
QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY user_id) <= 100
