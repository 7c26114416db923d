WITH valid AS {{valid_subscribers}}
SELECT output_name, row_count, (SELECT count(*) FROM valid) AS users
FROM (
    SELECT 'clean_users' AS output_name, count(*) AS row_count FROM valid
    UNION ALL SELECT 'processed_csv', count(*) FROM valid
    UNION ALL SELECT 'summary_metrics', 1
    UNION ALL SELECT 'churn_by_activity', count(*) FROM {{churn_by_activity}}
    UNION ALL SELECT 'churn_by_country', count(*) FROM {{churn_by_country}}
    UNION ALL SELECT 'churn_by_plan', count(*) FROM {{churn_by_plan}}
    UNION ALL SELECT 'risk_segments', count(*) FROM {{risk_segments}})
