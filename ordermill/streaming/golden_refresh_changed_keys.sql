WITH
-- include: messages
, states AS MATERIALIZED (
    SELECT 0 AS batch, * FROM (
-- include: given_golden
    )
    UNION ALL
    SELECT 1, * FROM (
        WITH applied AS (SELECT *, arrival AS position, false AS removes FROM changes
                         WHERE arrived_at < TIMESTAMPTZ '2024-03-07 11:15:00+00'),
-- include: changed_mirrors
-- include: golden_rows
    )
    UNION ALL
    SELECT 2, * FROM (
        WITH applied AS (SELECT *, arrival AS position, false AS removes FROM changes
                         WHERE arrived_at < TIMESTAMPTZ '2024-03-07 11:15:15+00'),
-- include: changed_mirrors
-- include: golden_rows
    )
    UNION ALL
    SELECT 3, * FROM (
        WITH applied AS (SELECT *, arrival AS position, false AS removes FROM changes
                         WHERE arrived_at < TIMESTAMPTZ '2024-03-14 00:00:00+00'),
-- include: changed_mirrors
-- include: golden_rows
    )
    UNION ALL
    SELECT 4, * FROM (
-- include: final_golden
    )
), keys AS (
    SELECT batch, po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item FROM states
), writes AS (
    -- A batch writes the rows that it didn't find as they are, and the keys that it lost.
    SELECT batch, po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item
    FROM (FROM states WHERE batch > 0 EXCEPT SELECT * REPLACE (batch + 1 AS batch) FROM states)
    UNION ALL
    (SELECT * REPLACE (batch + 1 AS batch) FROM keys WHERE batch < 4 EXCEPT FROM keys)
)
SELECT s.* EXCLUDE (batch), s.batch < 4 AS is_stale, coalesce(w.batches, []) AS written_in
FROM states s
LEFT JOIN (SELECT * EXCLUDE (batch), list(batch ORDER BY batch) AS batches FROM writes GROUP BY ALL) w
    USING (po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item)
QUALIFY s.batch = max(s.batch) OVER (PARTITION BY po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item)
