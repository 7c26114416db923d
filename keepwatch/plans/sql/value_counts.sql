SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INTEGER AS place
FROM (SELECT column_name, value, count(*) AS row_count FROM {{text_cells}} WHERE value IS NOT NULL GROUP BY ALL)
