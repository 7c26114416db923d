-- Median, mean and spread of each numeric feature of the valid subscribers, by its place from 1.
SELECT place, median(value) AS median, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS spread
FROM (SELECT unnest({{feature_numbers}}) AS value, unnest(range(1, 13)) AS place FROM {{valid_subscribers}})
GROUP BY place
