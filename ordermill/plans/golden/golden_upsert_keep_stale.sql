WITH
-- include: messages
, old_rows AS (
-- include: given_golden
), new_rows AS (
-- include: final_golden
)
SELECT *, false AS is_stale FROM new_rows
UNION ALL
SELECT *, true FROM old_rows
ANTI JOIN new_rows USING (po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item)
