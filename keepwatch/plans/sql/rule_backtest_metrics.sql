WITH verdicts AS (
    SELECT * FROM (
        SELECT churned = 'Yes' AS actual, days_since_last_login > 21 AS inactive,
            watch_sessions_per_week <= 4 AS low_activity, inactive OR low_activity AS high_risk,
            days_since_last_login > 10 OR watch_sessions_per_week <= 12 AS any_risk
        FROM {{valid_subscribers}})
    UNPIVOT (flagged FOR rule_name IN (inactive, low_activity, high_risk, any_risk))),
figures AS (
    SELECT rule_name,
        count(*) FILTER (NOT actual AND NOT flagged) AS tn, count(*) FILTER (NOT actual AND flagged) AS fp,
        count(*) FILTER (actual AND NOT flagged) AS fn, count(*) FILTER (actual AND flagged) AS tp,
        (tn + tp) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
        (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc
    FROM unnest(['inactive', 'low_activity', 'high_risk', 'any_risk']) AS rules (rule_name)
    LEFT JOIN verdicts USING (rule_name)
    GROUP BY rule_name)
SELECT *, (row_number() OVER (ORDER BY f1_score DESC, roc_auc DESC NULLS LAST, rule_name))::INTEGER AS place
FROM figures
