WITH accepted AS (
    SELECT *, {{default_segment}} AS segment
    FROM {{usable_updates}}
    QUALIFY [epoch_us(changed_at), update_id]
        = max([epoch_us(changed_at), update_id]) OVER (PARTITION BY user_id ORDER BY received_at, update_id))
SELECT update_id, user_id, changed_at,
    lag(update_id) OVER arrival AS previous_update_id, lag(segment) OVER arrival AS previous_segment
FROM accepted
WINDOW arrival AS (PARTITION BY user_id ORDER BY received_at, update_id)
QUALIFY segment = 'Riesgo alto' AND churned = 'No' AND previous_segment != 'Riesgo alto'
