SELECT ebeln, ebelp, delivery_rows, delivery_docs, delivered_qty,
    coalesce(lines, 0) AS schedule_lines, delivery_rows * schedule_lines AS joined_rows,
    joined_rows - delivery_docs * schedule_lines AS collapsed_rows
FROM ekpo
JOIN (SELECT ebeln, ebelp, count(*) AS delivery_rows, count(DISTINCT belnr) AS delivery_docs,
          sum(menge)::DECIMAL(23, 3) AS delivered_qty
      FROM ekbe WHERE bewtp = 'L' AND vgabe = '8' AND menge <> 0 GROUP BY ALL) USING (ebeln, ebelp)
LEFT JOIN (SELECT ebeln, ebelp, count(*) AS lines FROM eket GROUP BY ALL) USING (ebeln, ebelp)
