SELECT * FROM (
-- include: given_golden
) WHERE po_doc = (
    SELECT ebeln FROM ekbe JOIN ekko USING (ebeln) WHERE bsart IN ('UB', 'STO')
    GROUP BY ebeln ORDER BY count(*) DESC, ebeln LIMIT 1
)
