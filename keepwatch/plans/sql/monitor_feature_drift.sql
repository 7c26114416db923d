WITH monthly AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS changed_month
    FROM {{usable_updates}}
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_month ORDER BY changed_at DESC, update_id DESC) = 1
), both_tables AS (
    SELECT * EXCLUDE (user_id, churned, update_id, changed_at, received_at)
    FROM (SELECT * FROM monthly UNION ALL BY NAME SELECT * FROM {{valid_subscribers}})
), texts AS (
    UNPIVOT (SELECT changed_month, gender, country, subscription_type, payment_method, primary_device, favorite_genre
             FROM both_tables)
    ON COLUMNS(* EXCLUDE (changed_month)) INTO NAME column_name VALUE value
), numbers AS (
    UNPIVOT (SELECT * EXCLUDE (gender, country, subscription_type, payment_method, primary_device, favorite_genre)
             FROM both_tables)
    ON COLUMNS(* EXCLUDE (changed_month))::DOUBLE INTO NAME column_name VALUE value
), cuts AS (
    SELECT column_name, min(value) AS least, max(value) AS greatest, list(value ORDER BY value) AS sorted
    FROM numbers WHERE changed_month IS NULL GROUP BY ALL
), deciles AS (
    SELECT column_name, least, greatest, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS deciles FROM cuts
), binned AS (
    SELECT changed_month, column_name, len([cut FOR cut IN deciles IF cut < value])::VARCHAR AS bin,
           value < least OR value > greatest AS unseen
    FROM numbers JOIN deciles USING (column_name)
    UNION ALL
    SELECT changed_month, column_name, if(known, '=' || value, 'other'), known IS NULL
    FROM texts LEFT JOIN (SELECT DISTINCT column_name, value, true AS known FROM texts WHERE changed_month IS NULL)
    USING (column_name, value)
), counted AS (
    SELECT changed_month, column_name, bin, count(*) AS users, count_if(unseen) AS unseen,
           count(*) / sum(count(*)) OVER (PARTITION BY changed_month, column_name) AS share
    FROM binned GROUP BY changed_month, column_name, bin
), shares AS (
    SELECT changed_month, column_name, users, unseen, greatest(share, 0.0001) AS q, greatest(expected, 0.0001) AS p
    FROM (SELECT DISTINCT changed_month FROM monthly)
    CROSS JOIN (SELECT column_name, bin, share AS expected FROM counted WHERE changed_month IS NULL)
    FULL JOIN (SELECT * FROM counted WHERE changed_month IS NOT NULL) USING (changed_month, column_name, bin)
)
SELECT changed_month, column_name, sum(users)::BIGINT AS users, sum((q - p) * ln(q / p)) AS psi,
       sum(unseen)::BIGINT AS unseen
FROM shares
WHERE EXISTS (SELECT * FROM cuts)
GROUP BY ALL
