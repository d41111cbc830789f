WITH receipts AS (
    SELECT ebeln, ebelp, sum(if(shkzg = 'H', -menge, menge)) AS received
    FROM ekbe WHERE vgabe = '1' GROUP BY ALL
), queued AS (
    SELECT *, if(menge > 0, menge, 0) AS need, if(received > 0, received, 0) AS total,
        sum(need) OVER (PARTITION BY ebeln, ebelp ORDER BY eindt NULLS LAST, etenr) AS so_far
    FROM eket LEFT JOIN receipts USING (ebeln, ebelp)
)
SELECT ebeln, ebelp, etenr,
    (least(so_far, total) - least(so_far - need, total))::DECIMAL(13, 3) AS allocated_qty,
    (need - allocated_qty)::DECIMAL(13, 3) AS open_qty,
    allocated_qty = coalesce(wemng, 0) AS matches_mirror
FROM queued
