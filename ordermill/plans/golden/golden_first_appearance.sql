WITH
-- include: messages
, old_rows AS (
-- include: given_golden
), moments AS (
    SELECT ebeln, arrived_at, src_table, arrival AS upto,
        row_number() OVER (PARTITION BY ebeln ORDER BY arrival) AS moment
    FROM changes WHERE ebeln NOT IN (SELECT po_doc FROM old_rows)
), completed AS (
    SELECT po_doc AS ebeln, min(moment) AS moment FROM (
    -- include: golden_snapshots
    ) GROUP BY ALL
)
SELECT ebeln, first_change_at, arrived_at AS completed_at, src_table AS completed_by,
    moment AS changes_needed
FROM (SELECT ebeln, min(arrived_at) AS first_change_at FROM moments GROUP BY ALL)
LEFT JOIN completed USING (ebeln) LEFT JOIN moments USING (ebeln, moment)
