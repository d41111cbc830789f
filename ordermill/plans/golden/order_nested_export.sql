WITH items AS (
    SELECT ebeln, ebelp, matnr, menge,
        (SELECT count(DISTINCT belnr) FROM ekbe WHERE ebeln = i.ebeln AND ebelp = i.ebelp
            AND bewtp = 'L' AND vgabe = '8' AND menge <> 0) AS delivery_docs,
        coalesce((SELECT list(struct_pack(etenr, eindt, menge) ORDER BY etenr) FROM eket
                  WHERE ebeln = i.ebeln AND ebelp = i.ebelp), []) AS schedule
    FROM ekpo i
)
SELECT ebeln, bsart, reswk,
    coalesce((SELECT list(struct_pack(ebelp, matnr, menge, delivery_docs, schedule) ORDER BY ebelp)
              FROM items WHERE ebeln = h.ebeln), []) AS order_items
FROM ekko h
