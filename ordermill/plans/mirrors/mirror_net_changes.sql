WITH
-- include: messages
, given(src_table, row_key, whole) AS (
    SELECT 'EKKO', ebeln, to_json(t) FROM ekko t
    UNION ALL SELECT 'EKPO', ebeln || '|' || ebelp, to_json(t) FROM ekpo t
    UNION ALL SELECT 'EKET', concat_ws('|', ebeln, ebelp, etenr), to_json(t) FROM eket t
    UNION ALL SELECT 'EKPV', ebeln || '|' || ebelp, to_json(t) FROM ekpv t
    UNION ALL SELECT 'EKBE', concat_ws('|', ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei),
                     to_json(t) FROM ekbe t
), latest AS (
    SELECT src_table, row_key, arg_max(image, arrival) AS image, count(*) AS changes
    FROM changes GROUP BY ALL
), cells AS (
    SELECT src_table, row_key, image, unnest(json_keys(whole)) AS name,
        unnest(json_extract_string(whole, '$.*')) AS held
    FROM latest JOIN given USING (src_table, row_key)
), differences AS (
    SELECT cells.src_table, row_key, list_sort(list(name)) AS names
    FROM cells LEFT JOIN checked_fields f
        ON f.src_table = cells.src_table AND field_name = upper(name)
    WHERE name NOT IN ('att_rep_time', 'src_table') AND CASE
        WHEN kind = 'date' THEN
            try_cast(held AS DATE) IS DISTINCT FROM try_cast(image[upper(name)] AS DATE)
        WHEN kind IN ('quantity', 'price') THEN try_cast(held AS DECIMAL(13, 3))
            IS DISTINCT FROM try_cast(image[upper(name)] AS DECIMAL(13, 3))
        ELSE held IS DISTINCT FROM image[upper(name)] END
    GROUP BY ALL
)
SELECT src_table, row_key,
    CASE WHEN whole IS NULL THEN 'insert' WHEN names IS NULL THEN 'unchanged'
         ELSE 'update' END AS net_effect,
    coalesce(names, []) AS changed_columns, changes
FROM latest
LEFT JOIN given USING (src_table, row_key) LEFT JOIN differences USING (src_table, row_key)
