WITH
-- include: messages
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour_start,
    if(routed, src_table, 'OTHER') AS src_table, outcome,
    count(*) AS rows_read, count(DISTINCT (partition_id, msg_offset)) AS messages
FROM feed_rows GROUP BY 1, 2, 3
