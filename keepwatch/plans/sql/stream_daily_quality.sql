SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (defect = 'null_value') AS null_value,
    count(DISTINCT update_id) FILTER (defect = 'bad_churned') AS bad_churned,
    count(DISTINCT update_id) FILTER (defect LIKE 'range:%') AS out_of_range,
    count(DISTINCT update_id) FILTER (defect IS NULL) AS legal,
    count(DISTINCT update_id) FILTER (changed_at IS NULL) AS undated,
    count(DISTINCT update_id) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 24 * 3600000000) AS late
FROM (SELECT *, {{record_defect}} AS defect FROM subscriber_updates)
GROUP BY received_day
