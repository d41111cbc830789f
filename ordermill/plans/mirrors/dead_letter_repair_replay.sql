WITH
-- include: messages
, rewritten AS (
    SELECT partition_id, msg_offset, field_name, kind, CASE
        WHEN problem = 'bad_number' THEN replace(
            if(ends_with(raw_value, '-'), '-' || left(raw_value, -1), raw_value), ',', '.')
        WHEN problem IS NULL THEN raw_value
        WHEN regexp_full_match(raw_value, '\d{8}')
            THEN concat_ws('-', raw_value[1:4], raw_value[5:6], raw_value[7:8])
        WHEN regexp_full_match(raw_value, '\d\d\.\d\d\.\d{4}')
            THEN concat_ws('-', raw_value[7:10], raw_value[4:5], raw_value[1:2])
        ELSE nullif(raw_value, '0000-00-00') END AS raw_value
    FROM field_findings
), rechecked AS (
    SELECT partition_id, msg_offset, 0 = count(
        -- include: field_problem
        ) AS usable,
        max(try_cast(raw_value AS DECIMAL(13, 3))) FILTER (field_name = 'MENGE') AS quantity
    FROM rewritten GROUP BY ALL
)
SELECT partition_id, msg_offset, src_table, row_key,
    CASE WHEN NOT usable THEN 'unrepairable'
         WHEN arrival < max(arrival) FILTER (usable) OVER (PARTITION BY src_table, row_key)
             THEN 'superseded'
         ELSE 'applied' END AS result,
    if(usable, quantity, NULL) AS menge
FROM messages JOIN rechecked USING (partition_id, msg_offset)
QUALIFY outcome = 'bad_value'
