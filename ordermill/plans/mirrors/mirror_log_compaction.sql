WITH
-- include: messages
SELECT arg_max(partition_id, arrival) AS partition_id, arg_max(msg_offset, arrival) AS msg_offset,
    src_table, row_key, count(*) - 1 AS versions_dropped
FROM changes WHERE arrived_at < TIMESTAMPTZ '2024-03-14 00:00:00+00' GROUP BY ALL
UNION ALL
SELECT partition_id, msg_offset, src_table, row_key, 0
FROM changes WHERE arrived_at >= TIMESTAMPTZ '2024-03-14 00:00:00+00'
