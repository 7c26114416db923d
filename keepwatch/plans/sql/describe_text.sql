SELECT column_name, value_count, unique_values, top.value AS top_value, top.row_count AS top_count
FROM (
    SELECT column_name, count(value) AS value_count, count(DISTINCT value) AS unique_values
    FROM {{text_cells}}
    GROUP BY column_name)
LEFT JOIN (SELECT * FROM {{value_counts}} WHERE place = 1) AS top USING (column_name)
