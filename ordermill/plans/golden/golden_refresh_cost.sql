WITH
-- include: messages
, sizes AS (
    SELECT po_doc AS ebeln, count(*) AS size FROM (
    -- include: given_golden
    ) GROUP BY ALL
), activity AS (
    SELECT ebeln, count(*) AS changes, count(DISTINCT epoch_us(arrived_at) // 15000000) AS refreshes
    FROM changes GROUP BY ALL
)
SELECT activity.*, coalesce(size, 0) AS golden_rows, refreshes * golden_rows AS rows_rewritten
FROM activity LEFT JOIN sizes USING (ebeln)
