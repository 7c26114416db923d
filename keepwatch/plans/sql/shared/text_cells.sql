-- One row per raw subscriber row and text column.
-- A row of nulls is added, so that an empty table still names every column.
SELECT column_name, value
FROM (FROM subscribers UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    gender, country, subscription_type, payment_method, primary_device, favorite_genre, churned))
