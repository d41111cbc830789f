WITH facts AS (
    SELECT ebeln, ebelp,
        (SELECT coalesce(bsart, '') FROM ekko WHERE ebeln = i.ebeln) AS order_type,
        (SELECT count(*) FROM eket WHERE ebeln = i.ebeln AND ebelp = i.ebelp) AS lines,
        (SELECT count(*) FROM ekbe WHERE ebeln = i.ebeln AND ebelp = i.ebelp) AS events,
        (SELECT count(*) FROM ekbe WHERE ebeln = i.ebeln AND ebelp = i.ebelp
            AND bewtp = 'L' AND vgabe = '8') AS deliveries,
        (SELECT count(DISTINCT belnr) FROM ekbe WHERE ebeln = i.ebeln AND ebelp = i.ebelp
            AND bewtp = 'L' AND vgabe = '8' AND menge <> 0) AS documents
    FROM ekpo i
)
SELECT ebeln, ebelp,
    CASE WHEN order_type IS NULL THEN 'no_header'
         WHEN order_type NOT IN ('UB', 'STO') THEN 'order_type'
         WHEN lines = 0 THEN 'no_schedule' WHEN events = 0 THEN 'no_history'
         WHEN deliveries = 0 THEN 'no_delivery' WHEN documents = 0 THEN 'zero_quantity'
         ELSE 'included' END AS reason,
    if(reason = 'included', lines * documents, 0) AS golden_rows
FROM facts
