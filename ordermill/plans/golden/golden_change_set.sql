WITH
-- include: messages
, old_rows AS (
-- include: given_golden
), new_rows AS (
-- include: final_golden
), paired AS (
    SELECT po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item, was, becomes
    FROM (SELECT *, to_json(t) AS was FROM old_rows t)
    FULL JOIN (SELECT *, to_json(t) AS becomes FROM new_rows t)
        USING (po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item)
), compared AS (
    SELECT * EXCLUDE (was, becomes),
        CASE WHEN was IS NULL THEN 'insert' WHEN becomes IS NULL THEN 'delete'
             ELSE 'update' END AS change_type,
        if(change_type = 'update', list_sort([
            name FOR name IN json_keys(was)[1:35]
            IF json_extract_string(was, name) IS DISTINCT FROM json_extract_string(becomes, name)
        ]), []) AS changed_columns
    FROM paired
)
SELECT * FROM compared WHERE change_type <> 'update' OR len(changed_columns) > 0
