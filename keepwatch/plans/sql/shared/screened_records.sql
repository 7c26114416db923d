-- Each distinct row of "records" with the reason for rejecting it.
SELECT *,
    CASE WHEN count(user_id) OVER (PARTITION BY user_id) > 1 THEN 'duplicate_id' ELSE {{record_defect}} END AS reason
FROM (SELECT DISTINCT * FROM records)
