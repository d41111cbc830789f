SELECT i.ebeln, i.ebelp, i.bstae, i.evers, s.ebeln IS NOT NULL AS has_shipping, s.lprio, s.vsbed,
    (SELECT bsbez FROM t163m t WHERE t.bstae = i.bstae AND t.spras = 'E') AS bsbez,
    (SELECT evtxt FROM t027b t WHERE t.evers = i.evers AND t.spras = 'E') AS evtxt
FROM ekpo i LEFT JOIN ekpv s ON s.ebeln = i.ebeln AND s.ebelp = i.ebelp
