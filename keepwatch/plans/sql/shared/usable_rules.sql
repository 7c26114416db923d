-- Every rules document that is a JSON object, with its thresholds.
WITH documents AS (SELECT try_order, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM rule_documents),
limits AS (
    SELECT *, [CASE WHEN json_type(found) IN ('BIGINT', 'UBIGINT') THEN try_cast(found AS INTEGER) END
               FOR found IN json_extract(document, ['$.risk_rules.low_sessions_threshold',
                                                    '$.risk_rules.high_sessions_threshold',
                                                    '$.risk_rules.inactive_days_medium',
                                                    '$.risk_rules.inactive_days_high'])] AS given
    FROM documents
    WHERE json_type(document) = 'OBJECT')
SELECT try_order, document,
    coalesce(given[1], 4) AS low_sessions_threshold,
    coalesce(given[2], 12) AS high_sessions_threshold,
    coalesce(given[3], 10) AS inactive_days_medium,
    coalesce(given[4], 21) AS inactive_days_high
FROM limits
