WITH
-- include: messages
, applied AS (SELECT *, arrival AS position, false AS removes FROM changes),
-- include: changed_mirrors
SELECT items.ebeln, ebelp, matnr, menge, image['ZZ_COLD_CHAIN'] AS zz_cold_chain
FROM items LEFT JOIN changes ON arrival = position
