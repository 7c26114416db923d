SELECT * FROM {{usable_rules}} ORDER BY try_order LIMIT 1
