SELECT country, real,
    count(*) FILTER (real = actual AND NOT flagged) AS predicho_no_churn,
    count(*) FILTER (real = actual AND flagged) AS predicho_churn
FROM (
    SELECT country, if(churned = 'Yes', 'Churn', 'No churn') AS actual, {{default_segment}} = 'Riesgo alto' AS flagged,
        unnest(['No churn', 'Churn']) AS real
    FROM {{valid_subscribers}})
GROUP BY ALL
