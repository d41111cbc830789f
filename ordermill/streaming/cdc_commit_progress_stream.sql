WITH
-- include: messages
, progress AS (
    SELECT *, max(msg_offset + 1) FILTER (arrived_at < TIMESTAMPTZ '2024-03-11 00:00:00+00')
                  OVER (PARTITION BY partition_id) AS next_offset,
        coalesce(msg_offset >= next_offset, true) AS waits
    FROM messages
)
SELECT partition_id, 'golden_job' AS consumer_group, next_offset, count(*) FILTER (waits) AS waiting,
    min(arrived_at) FILTER (waits) AS oldest_waiting_at,
    count(DISTINCT ebeln) FILTER (waits AND outcome = 'stored') AS orders_behind
FROM progress GROUP BY partition_id, next_offset
