WITH records AS {{read_subscriber_csv}},
shapes AS (
    SELECT file_id, count(*) - 1 AS data_lines, bool_or(is_malformed) AS is_malformed, any_value(names) AS names
    FROM {{split_lines}}
    GROUP BY file_id),
cells AS (
    SELECT *
    FROM (SELECT file_id, COLUMNS(* EXCLUDE (file_id, line_no))::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id))))),
findings AS (
    SELECT file_id,
        count(cell) FILTER (column_name = 'user_id') > count(DISTINCT cell) FILTER (column_name = 'user_id') AS repeats,
        string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (cell IS NULL) AS with_nulls,
        bool_or(column_name = 'churned' AND cell NOT IN ('Yes', 'No')) AS has_bad_label,
        arg_min(column_name, check_no) FILTER (try_cast(cell AS DOUBLE) NOT BETWEEN low AND high) AS out_of_range
    FROM cells LEFT JOIN {{legal_ranges}} USING (column_name)
    GROUP BY file_id),
judged AS (
    SELECT *,
        list_sort([name FOR name IN {{required_columns}} IF NOT list_contains(coalesce(names, []), name)]) AS lacking,
        CASE WHEN is_malformed THEN 'malformed'
             WHEN len(lacking) > 0 THEN 'missing_columns'
             WHEN repeats THEN 'duplicate_id'
             WHEN with_nulls IS NOT NULL THEN 'null_value'
             WHEN has_bad_label THEN 'bad_churned'
             WHEN out_of_range IS NOT NULL THEN 'out_of_range'
             ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT file_id FROM export_lines)
    LEFT JOIN shapes USING (file_id)
    LEFT JOIN findings USING (file_id))
SELECT file_id, coalesce(data_lines, 0) AS data_lines, verdict,
    CASE verdict WHEN 'missing_columns' THEN array_to_string(lacking, ',')
                 WHEN 'null_value' THEN with_nulls
                 WHEN 'out_of_range' THEN out_of_range END AS bad_columns
FROM judged
