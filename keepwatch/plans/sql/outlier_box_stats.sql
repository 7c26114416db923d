WITH cells AS {{numeric_cells}},
boxes AS (
    SELECT column_name, q1, median, q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM {{describe_numeric}})
SELECT column_name, q1, median, q3,
    min(value) FILTER (value >= low) AS whisker_low,
    max(value) FILTER (value <= high) AS whisker_high,
    count(*) FILTER (value < low) AS outliers_low,
    count(*) FILTER (value > high) AS outliers_high
FROM cells JOIN boxes USING (column_name)
GROUP BY ALL
