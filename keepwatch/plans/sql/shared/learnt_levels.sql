-- The values of each text feature of the valid subscribers, by its place from 1, with their users and their slots.
SELECT place, value, count(*) AS users, (row_number() OVER (ORDER BY place, value) - 1)::INTEGER AS slot
FROM (SELECT unnest({{feature_texts}}) AS value, unnest(range(1, 7)) AS place FROM {{valid_subscribers}})
GROUP BY place, value
