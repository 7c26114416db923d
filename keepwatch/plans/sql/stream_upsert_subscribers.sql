SELECT * EXCLUDE (update_id, changed_at, received_at), update_id, changed_at
FROM {{usable_updates}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
