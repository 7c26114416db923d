WITH records AS (SELECT * EXCLUDE (file_id, line_no) FROM {{read_subscriber_csv}})
SELECT * FROM {{cleaned_records}}
