WITH counts AS (SELECT * FROM {{rule_backtest_metrics}} WHERE rule_name = 'high_risk'),
classes AS (
    SELECT label, hits / greatest(predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
        2 * hits / greatest(predicted + support, 1) AS f1_score, support
    FROM (SELECT 'No churn' AS label, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM counts
          UNION ALL SELECT 'Churn', tp, tp + fp, tp + fn FROM counts))
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS(['precision', 'recall', 'f1_score'])), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS(['precision', 'recall', 'f1_score']) * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes
