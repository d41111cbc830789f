SELECT
-- include: golden_columns
FROM (SELECT DISTINCT ebeln, ebelp, belnr FROM history
      WHERE bewtp = 'L' AND vgabe = '8' AND menge <> 0) d
JOIN items i USING (ebeln, ebelp)
JOIN lines l USING (ebeln, ebelp)
JOIN headers h USING (ebeln)
LEFT JOIN shipping s USING (ebeln, ebelp)
WHERE h.bsart IN ('UB', 'STO')
