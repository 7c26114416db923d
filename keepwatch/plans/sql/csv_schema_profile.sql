WITH headers AS (
    SELECT file_id, names
    FROM (SELECT DISTINCT file_id FROM export_lines)
    LEFT JOIN (SELECT * FROM {{split_lines}} WHERE is_header) USING (file_id)),
named AS (SELECT DISTINCT file_id, names, unnest(list_concat(names, {{required_columns}})) AS column_name FROM headers),
observed AS (
    SELECT file_id, column_name, count(*) AS fields,
        CASE WHEN bool_and(is_integer) THEN 'integer' WHEN bool_and(is_number) THEN 'float' ELSE 'text' END AS kind
    FROM {{filled_fields}}
    GROUP BY ALL)
SELECT file_id, column_name,
    CASE WHEN list_position(names, column_name) IS NULL THEN 'missing'
         WHEN list_contains({{required_columns}}, column_name) THEN 'present'
         ELSE 'extra' END AS status,
    list_position(names, column_name) AS column_no,
    CASE WHEN status != 'missing' THEN coalesce(fields, 0) END AS filled,
    CASE WHEN status != 'missing' THEN coalesce(kind, 'empty') END AS inferred_type
FROM named LEFT JOIN observed USING (file_id, column_name)
