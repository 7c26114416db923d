SELECT user_id, count(*) AS row_count, count(DISTINCT records) AS versions, versions > 1 AS conflicting
FROM {{subscriber_rows}} AS records
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
