SELECT column_name, null_count, null_count / (SELECT nullif(count(*), 0) FROM subscribers) AS null_share,
    null_count = 0 AS passes
FROM (SELECT count(*) - count(COLUMNS(*)) FROM {{subscriber_rows}}) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
