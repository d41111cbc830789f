WITH used(lookup_name, code, ebeln) AS (
    SELECT 't163m', bstae, ebeln FROM ekpo UNION ALL SELECT 't027b', evers, ebeln FROM ekpo
), texts(lookup_name, code, spras, text) AS (
    SELECT 't163m', bstae, spras, bsbez FROM t163m
    UNION ALL SELECT 't027b', evers, spras, evtxt FROM t027b
)
SELECT lookup_name, code,
    CASE WHEN known IS NULL THEN 'unknown_code' WHEN spras IS NULL THEN 'no_english'
         ELSE 'empty_text' END AS gap,
    count(*) AS item_count, count(DISTINCT ebeln) AS order_count
FROM used
LEFT JOIN (SELECT DISTINCT lookup_name, code, true AS known FROM texts) USING (lookup_name, code)
LEFT JOIN (FROM texts WHERE spras = 'E') USING (lookup_name, code)
WHERE trim(code, ' ') <> '' AND coalesce(trim(text, ' '), '') = '' GROUP BY ALL
