WITH
-- include: messages
SELECT partition_id, msg_offset, field_name, src_table, row_key,
    before_image[field_name] AS old_value, image[field_name] AS new_value
FROM changes JOIN (SELECT DISTINCT src_table, field_name FROM field_config) USING (src_table)
WHERE operation = 'UPDATE' AND before_image IS NOT NULL AND field_name <> 'ATT_Rep_Time'
  AND old_value IS DISTINCT FROM new_value
