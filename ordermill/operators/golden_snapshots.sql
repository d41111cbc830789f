-- By brute force: for each row of moments(ebeln, moment, upto), that order's golden rows after
-- all changes up to arrival number upto.
WITH applied AS (SELECT *, arrival AS position, false AS removes FROM changes),
-- include: mirror_versions
, headers AS (
    FROM header_versions JOIN moments USING (ebeln) WHERE position <= upto
    QUALIFY position = max(position) OVER (PARTITION BY moment, ebeln)
), items AS (
    FROM item_versions JOIN moments USING (ebeln) WHERE position <= upto
    QUALIFY position = max(position) OVER (PARTITION BY moment, ebeln, ebelp)
), lines AS (
    FROM line_versions JOIN moments USING (ebeln) WHERE position <= upto
    QUALIFY position = max(position) OVER (PARTITION BY moment, ebeln, ebelp, etenr)
), shipping AS (
    FROM shipping_versions JOIN moments USING (ebeln) WHERE position <= upto
    QUALIFY position = max(position) OVER (PARTITION BY moment, ebeln, ebelp)
), history AS (
    FROM history_versions JOIN moments USING (ebeln) WHERE position <= upto
    QUALIFY position = max(position) OVER (
        PARTITION BY moment, ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei)
)
SELECT moment,
-- include: golden_columns
FROM (SELECT DISTINCT moment, ebeln, ebelp, belnr FROM history
      WHERE bewtp = 'L' AND vgabe = '8' AND menge <> 0) d
JOIN items i USING (moment, ebeln, ebelp)
JOIN lines l USING (moment, ebeln, ebelp)
JOIN headers h USING (moment, ebeln)
LEFT JOIN shipping s USING (moment, ebeln, ebelp)
WHERE h.bsart IN ('UB', 'STO')
