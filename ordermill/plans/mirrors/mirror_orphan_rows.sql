WITH children(src_table, row_key, ebeln, ebelp) AS (
    SELECT 'EKPO', ebeln || '|' || ebelp, ebeln, ebelp FROM ekpo
    UNION ALL SELECT 'EKET', concat_ws('|', ebeln, ebelp, etenr), ebeln, ebelp FROM eket
    UNION ALL SELECT 'EKPV', ebeln || '|' || ebelp, ebeln, ebelp FROM ekpv
    UNION ALL SELECT 'EKBE', concat_ws('|', ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei),
                     ebeln, ebelp FROM ekbe
), checked AS (
    SELECT src_table, row_key,
        NOT EXISTS (FROM ekko h WHERE h.ebeln = c.ebeln) AS header_missing,
        NOT EXISTS (FROM ekpo i WHERE i.ebeln = c.ebeln AND i.ebelp = c.ebelp) AS item_missing
    FROM children c
)
SELECT * FROM checked WHERE header_missing OR item_missing
