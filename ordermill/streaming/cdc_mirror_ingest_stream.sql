WITH
-- include: messages
, applied AS (SELECT *, arrival AS position, false AS removes FROM changes),
-- include: changed_mirrors
, mirror_rows(src_table, row_key, att_rep_time, menge, position) AS (
    SELECT 'EKPO', ebeln || '|' || ebelp, att_rep_time, menge, position FROM items
    UNION ALL SELECT 'EKKO', ebeln, att_rep_time, NULL, position FROM headers
    UNION ALL SELECT 'EKET', concat_ws('|', ebeln, ebelp, etenr), att_rep_time, menge, position
              FROM lines
    UNION ALL SELECT 'EKPV', ebeln || '|' || ebelp, att_rep_time, NULL, position FROM shipping
    UNION ALL SELECT 'EKBE', concat_ws('|', ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei),
                     att_rep_time, menge, position FROM history
)
SELECT m.* EXCLUDE (position), partition_id, msg_offset
FROM mirror_rows m LEFT JOIN changes ON arrival = position
