WITH
-- include: messages
SELECT transaction_id, count(*) AS messages,
    count(*) FILTER (outcome <> 'stored') AS failed_messages,
    count(DISTINCT ebeln) FILTER (outcome = 'stored') AS order_count,
    list_sort(list(DISTINCT src_table)) AS src_tables,
    min(arrived_at) AS first_at, max(arrived_at) AS last_at,
    epoch_us(first_at) // 15000000 <> epoch_us(last_at) // 15000000 AS spans_windows
FROM messages WHERE routed AND transaction_id IS NOT NULL GROUP BY transaction_id
