WITH
-- include: messages
, sizes AS (
    SELECT po_doc AS ebeln, count(*) AS size FROM (
    -- include: given_golden
    ) GROUP BY ALL
), committed AS (
    FROM offset_commits
    WHERE consumer_group = 'golden_job' AND committed_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT ebeln, count(*) AS waiting_changes, min(arrived_at) AS behind_since,
    coalesce(max(size), 0) AS golden_rows
FROM changes LEFT JOIN committed USING (partition_id) LEFT JOIN sizes USING (ebeln)
WHERE arrived_at < TIMESTAMPTZ '2024-03-14 00:00:00+00' AND coalesce(msg_offset >= next_offset, true)
GROUP BY ebeln
