WITH regions AS (
    SELECT * FROM (SELECT DISTINCT * FROM country_regions) QUALIFY count(*) OVER (PARTITION BY country) = 1)
SELECT make_timestamp(epoch_us(changed_at))::DATE AS changed_day, coalesce(regions.region, 'Unknown') AS region,
    {{default_segment}} AS churn_risk_segment, count(*) AS updates, count(*) FILTER (churned = 'Yes') AS churn_updates
FROM {{usable_updates}} LEFT JOIN regions USING (country)
WHERE epoch_us(received_at) - epoch_us(changed_at) <= 168 * 3600000000
GROUP BY ALL
