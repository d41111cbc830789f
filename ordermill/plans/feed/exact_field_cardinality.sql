WITH
-- include: messages
SELECT src_table, field_name,
    count(DISTINCT image[field_name]) FILTER (trim(image[field_name], ' ') <> '') AS distinct_values
FROM changes JOIN field_config USING (src_table) GROUP BY ALL
