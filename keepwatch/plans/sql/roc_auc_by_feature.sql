-- The Mann-Whitney statistic, from the positives' mean ranks.
SELECT column_name,
    count(value) FILTER (churned = 'Yes') AS positives,
    count(value) FILTER (churned = 'No') AS negatives,
    (sum(mean_rank) FILTER (churned = 'Yes' AND value IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (SELECT * REPLACE (if(churned IN ('Yes', 'No'), value, NULL) AS value) FROM {{numeric_cells}})
    WINDOW by_value AS (PARTITION BY column_name ORDER BY value NULLS LAST))
GROUP BY column_name
