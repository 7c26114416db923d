WITH levels AS {{learnt_levels}},
filled AS (
    SELECT update_id, {{feature_numbers}} AS numbers, {{feature_texts}} AS texts,
        (SELECT list(learnt ORDER BY place) FROM {{learnt_numbers}} AS learnt) AS scales
    FROM {{impute_missing}}),
slots AS (
    SELECT update_id, list(slot ORDER BY slot) AS slots
    FROM (SELECT update_id, unnest(texts) AS value, unnest(range(1, 7)) AS place FROM filled)
    JOIN levels USING (place, value)
    GROUP BY update_id)
SELECT update_id, [(numbers[i] - scales[i].mean) / scales[i].spread FOR i IN range(1, 13)] AS scaled,
    coalesce(slots.slots, []) AS active_slots, (SELECT count(*) FROM levels)::INTEGER AS slot_count
FROM filled LEFT JOIN slots USING (update_id)
