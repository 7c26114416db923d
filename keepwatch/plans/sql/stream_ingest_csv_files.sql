SELECT file_id, coalesce(legal, 0) AS accepted, data_lines - accepted AS rejected
FROM (SELECT file_id, greatest(count(*) FILTER (line != '') - 1, 0) AS data_lines FROM export_lines GROUP BY file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS legal FROM {{read_subscriber_csv}} WHERE {{record_defect}} IS NULL GROUP BY file_id
) USING (file_id)
