SELECT i.werks, i.matnr, i.meins,
    coalesce(sum(if(shkzg = 'S', -e.menge, e.menge)) FILTER (vgabe = '6'), 0)::DECIMAL(23, 3)
        AS issued_qty,
    coalesce(sum(if(shkzg = 'H', -e.menge, e.menge)) FILTER (vgabe = '1'), 0)::DECIMAL(23, 3)
        AS received_qty,
    (issued_qty - received_qty)::DECIMAL(23, 3) AS in_transit_qty
FROM ekbe e JOIN ekpo i USING (ebeln, ebelp) JOIN ekko h USING (ebeln)
WHERE vgabe IN ('6', '1') AND h.bsart IN ('UB', 'STO') GROUP BY i.werks, i.matnr, i.meins
