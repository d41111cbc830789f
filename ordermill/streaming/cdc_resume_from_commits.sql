WITH
-- include: messages
, committed AS (
    FROM offset_commits
    WHERE consumer_group = 'golden_job' AND committed_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT partition_id, msg_offset, if(next_offset IS NULL, 'latest', 'committed') AS start_mode, outcome
FROM messages LEFT JOIN committed USING (partition_id)
WHERE msg_offset >= next_offset
   OR (next_offset IS NULL AND arrived_at >= TIMESTAMPTZ '2024-03-14 00:00:00+00')
