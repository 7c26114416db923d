WITH offers AS (SELECT *, json_extract(document, '$.genre_priority[*]') AS entries FROM {{rules_in_force}})
SELECT (place - 1)::INTEGER AS entry_no,
    CASE WHEN json_type(entry, 'favorite_genre') = 'VARCHAR' THEN entry ->> 'favorite_genre' END AS favorite_genre,
    CASE WHEN json_type(entry, 'genre_priority_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (entry ->> 'genre_priority_score')::DOUBLE END AS genre_priority_score,
    CASE WHEN json_type(entry, 'campaign') = 'VARCHAR' THEN entry ->> 'campaign' END AS campaign,
    try_order,
    CASE WHEN json_type(document, 'version') = 'VARCHAR' THEN document ->> 'version' END AS version,
    low_sessions_threshold, high_sessions_threshold, inactive_days_medium, inactive_days_high
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM offers)
