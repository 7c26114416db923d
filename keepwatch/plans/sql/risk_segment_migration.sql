WITH earlier AS (SELECT user_id, churned, {{default_segment}} AS segment FROM {{valid_subscribers}}),
later AS (SELECT user_id, churned, {{default_segment}} AS segment FROM {{upsert_subscribers}})
SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment, count(*) AS users,
    count(*) FILTER (earlier.churned = 'No' AND later.churned = 'Yes') AS newly_churned,
    count(*) FILTER (earlier.churned = 'Yes' AND later.churned = 'No') AS won_back
FROM later LEFT JOIN earlier USING (user_id)
GROUP BY ALL
