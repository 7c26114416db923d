WITH records AS {{subscriber_rows}},
different AS (SELECT DISTINCT * FROM records)
SELECT count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE subscribers))::INTEGER AS column_count,
    count(*) - (SELECT count(*) FROM different) AS duplicate_rows,
    (SELECT count(*) FROM different) AS distinct_rows,
    count(*) - (SELECT count(*) FROM records WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM records
