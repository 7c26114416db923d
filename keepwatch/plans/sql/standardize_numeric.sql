SELECT user_id,
    coalesce((COLUMNS(* EXCLUDE (user_id)) - avg(COLUMNS(* EXCLUDE (user_id))) OVER ())
             / nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id))) OVER (), 0), 0)
FROM (
    SELECT * EXCLUDE (gender, country, subscription_type, payment_method, primary_device, favorite_genre, churned)
    FROM {{valid_subscribers}})
