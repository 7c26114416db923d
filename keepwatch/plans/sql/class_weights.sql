SELECT *, users / sum(users) OVER () AS share, sum(users) OVER () / (users * count(*) OVER ()) AS weight
FROM (SELECT (churned = 'Yes')::INTEGER AS churned_binary, count(*) AS users FROM {{valid_subscribers}} GROUP BY ALL)
