WITH
-- include: messages
, lists AS (
    SELECT src_table, list(field_name ORDER BY field_pos) AS names FROM field_config GROUP BY ALL
)
SELECT partition_id, msg_offset, src_table,
    coalesce([image[name] FOR name IN names], []) AS field_values
FROM messages LEFT JOIN lists USING (src_table) WHERE routed
