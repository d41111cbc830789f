SELECT po_doc, if(bool_or(po_line_qty = 0), 'failed', 'written') AS result,
    if(result = 'failed', 0, count(*)) AS rows_written,
    min(po_doc_item_num) FILTER (po_line_qty = 0) AS first_bad_item
FROM (
-- include: given_golden
) GROUP BY po_doc
