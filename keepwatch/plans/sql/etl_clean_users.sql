WITH records AS {{subscriber_rows}}
SELECT * FROM {{cleaned_records}}
