WITH
-- include: messages
, stored AS (
    SELECT src_table, row_key, max(arrival) AS last_stored, max(arrived_at) AS last_stored_at
    FROM changes GROUP BY ALL
)
SELECT src_table, row_key, count(*) AS open_failures, min(arrived_at) AS failing_since,
    last_stored_at
FROM messages LEFT JOIN stored USING (src_table, row_key)
WHERE outcome = 'bad_value' AND arrival > coalesce(last_stored, 0) GROUP BY ALL
