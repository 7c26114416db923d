-- The round trip through CSV changes nothing.
SELECT * FROM {{etl_clean_users}}
