SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY value))::INTEGER AS option_no
FROM (
    SELECT DISTINCT filter_name, value
    FROM {{valid_subscribers}} UNPIVOT (value FOR filter_name IN (country, subscription_type)))
