SELECT churned, count(*) AS row_count, churned IN ('Yes', 'No') AS is_legal,
    CASE WHEN word IN ('yes', 'true', '1', 'si', 'sí') THEN 1
         WHEN word IN ('no', 'false', '0') THEN 0 END AS churned_binary
FROM (
    SELECT churned, lower(regexp_replace(churned, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS word
    FROM subscribers)
WHERE churned IS NOT NULL
GROUP BY churned, word
