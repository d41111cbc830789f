WITH RECURSIVE documents AS MATERIALIZED (
    SELECT e.ebeln, e.ebelp, e.belnr, min(p.belnr) AS parent_belnr
    FROM ekbe e LEFT JOIN ekbe p
        ON p.ebeln = e.ebeln AND p.ebelp = e.ebelp AND p.belnr = e.lfbnr AND p.belnr <> e.belnr
    GROUP BY ALL
), descent(ebeln, ebelp, belnr, root_belnr, steps_to_root) AS (
    SELECT ebeln, ebelp, belnr, belnr, 0 FROM documents WHERE parent_belnr IS NULL
    UNION ALL
    SELECT d.ebeln, d.ebelp, d.belnr, root_belnr, steps_to_root + 1
    FROM documents d JOIN descent p
        ON p.ebeln = d.ebeln AND p.ebelp = d.ebelp AND p.belnr = d.parent_belnr
)
SELECT * FROM documents LEFT JOIN descent USING (ebeln, ebelp, belnr)
