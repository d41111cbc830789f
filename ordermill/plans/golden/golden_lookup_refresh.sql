WITH
-- include: messages
, old_rows AS (
-- include: given_golden
), updates AS (
    SELECT src_table, image[if(src_table = 'T163M', 'BSTAE', 'EVERS')] AS code,
        image[if(src_table = 'T163M', 'BSBEZ', 'EVTXT')] AS text
    FROM messages
    WHERE src_table IN ('T163M', 'T027B') AND image['SPRAS'] = 'E' AND trim(code, ' ') <> ''
    QUALIFY arrival = max(arrival) OVER (PARTITION BY src_table, code)
)
SELECT po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item,
    if(c.code IS NULL, sto_ship_descr, c.text) AS sto_ship_descr,
    if(i.code IS NULL, sto_ship_instrn, i.text) AS sto_ship_instrn
FROM old_rows
LEFT JOIN updates c ON c.src_table = 'T163M' AND c.code = confirmation_control_key
LEFT JOIN updates i ON i.src_table = 'T027B' AND i.code = delv_doc_ship_instructions
EXCEPT
SELECT po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item, sto_ship_descr, sto_ship_instrn
FROM old_rows
