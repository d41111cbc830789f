WITH
-- include: messages
, applied AS (SELECT *, arrival AS position, false AS removes FROM changes),
-- include: mirror_versions
, states(position, identity, watched) AS (
    SELECT position, ['EKKO', ebeln],
        json_array(bsart, loekz, aedat, ernam, lifnr, waers, bedat, reswk) FROM header_versions
    UNION ALL SELECT position, ['EKPO', ebeln, ebelp],
        json_array(loekz, aedat, matnr, werks, lgort, menge, meins, bprme, netpr, elikz, pstyp,
                   evers, bstae, eglkz, kztlf) FROM item_versions
    UNION ALL SELECT position, ['EKET', ebeln, ebelp, etenr],
        json_array(eindt, menge, wemng, uzeit) FROM line_versions
    UNION ALL SELECT position, ['EKPV', ebeln, ebelp],
        json_array(lprio, vsbed) FROM shipping_versions
    UNION ALL SELECT position, ['EKBE', ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei],
        json_array(bewtp, menge) FROM history_versions
), compared AS (
    SELECT position, watched IS DISTINCT FROM
        lag(watched) OVER (PARTITION BY identity ORDER BY position) AS needs_refresh
    FROM states
)
SELECT partition_id, msg_offset, src_table, ebeln, needs_refresh
FROM changes JOIN compared ON position = arrival
