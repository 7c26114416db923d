WITH chosen AS (
    SELECT filter_id, churned, avg_watch_time_minutes AS value
    FROM dashboard_filters JOIN {{valid_subscribers}} ON {{is_selected}}),
boxes AS (
    SELECT filter_id, churned,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM chosen
    GROUP BY filter_id, churned)
SELECT filter_id, churned, count(*) AS usuarios, q1, median, q3,
    min(value) FILTER (value >= low) AS whisker_low,
    max(value) FILTER (value <= high) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outliers
FROM chosen JOIN boxes USING (filter_id, churned)
GROUP BY ALL
