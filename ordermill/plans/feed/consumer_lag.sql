WITH committed AS (
    FROM offset_commits WHERE committed_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM committed)) AS consumer_group
    FROM (SELECT DISTINCT partition_id, msg_offset, arrived_at FROM change_feed
          WHERE arrived_at < TIMESTAMPTZ '2024-03-14 00:00:00+00')
)
SELECT consumer_group, partition_id, next_offset AS committed_offset,
    count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS waiting,
    min(arrived_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_waiting_at
FROM offered LEFT JOIN committed USING (consumer_group, partition_id) GROUP BY ALL
