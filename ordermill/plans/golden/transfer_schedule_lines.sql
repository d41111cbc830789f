SELECT ebeln, ebelp, etenr, h.bsart, h.reswk, i.matnr, i.werks, i.menge AS item_qty,
    l.eindt, l.menge AS sched_qty, l.wemng
FROM eket l JOIN ekpo i USING (ebeln, ebelp) JOIN ekko h USING (ebeln)
WHERE h.bsart IN ('UB', 'STO')
